-- The user genre distribution split by release date.
SELECT spotify_playlist_id, playlist_name, genre_name, release_date, track_count, fact_rows / sum(fact_rows) OVER (PARTITION BY spotify_playlist_id) AS proportion FROM (
        SELECT spotify_playlist_id, playlist_name, genre_name, release_date, count(DISTINCT canonical_track_id) AS track_count, count(*) AS fact_rows
        FROM user_facts WHERE genre_name IN (SELECT genre_name FROM allowed) GROUP BY ALL)
