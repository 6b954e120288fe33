-- Tracks tagged with the placeholder genre unknown.
SELECT count(DISTINCT canonical_track_id) AS tracks FROM track_genres WHERE lower(trim(genre_name, ' ')) = 'unknown'
