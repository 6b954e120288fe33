-- Null or space-only artist, track and genre names in the model.
SELECT (SELECT count(*) FROM artists WHERE COALESCE(trim(artist_name, ' '), '') = '') AS missing_artist_names,
       (SELECT count(*) FROM tracks WHERE COALESCE(trim(track_name, ' '), '') = '') AS missing_track_names,
       (SELECT count(*) FROM genres WHERE COALESCE(trim(genre_name, ' '), '') = '') AS missing_genre_names
