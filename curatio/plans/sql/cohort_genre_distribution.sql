-- The allowed-genre distribution over playlists of both cohorts.
SELECT playlist_type, spotify_playlist_id, playlist_name, genre_name, track_count, fact_rows / sum(fact_rows) OVER (PARTITION BY spotify_playlist_id) AS proportion FROM (
        SELECT playlist_type, spotify_playlist_id, playlist_name, genre_name, count(DISTINCT canonical_track_id) AS track_count, count(*) AS fact_rows
        FROM cohort_facts WHERE genre_name IN (SELECT genre_name FROM allowed) GROUP BY ALL)
