-- Row counts of the ten analysis views.
SELECT 'classify_playlists' AS view_name, count(*) AS rows FROM classified
UNION ALL
SELECT 'user_curated_playlists' AS view_name, count(*) AS rows FROM user_playlists
UNION ALL
SELECT 'user_track_facts' AS view_name, count(*) AS rows FROM user_facts
UNION ALL
SELECT 'cohort_track_facts' AS view_name, count(*) AS rows FROM cohort_facts
UNION ALL
SELECT 'nationality_distribution' AS view_name, count(*) AS rows FROM nationality_dist
UNION ALL
SELECT 'genre_distribution' AS view_name, count(*) AS rows FROM genre_dist
UNION ALL
SELECT 'artist_exposure' AS view_name, count(*) AS rows FROM artist_dist
UNION ALL
SELECT 'cohort_nationality_distribution', count(*) FROM (SELECT DISTINCT spotify_playlist_id, nationality FROM cohort_facts WHERE is_african_nationality = 'African')
UNION ALL
SELECT 'cohort_genre_distribution', count(*) FROM (SELECT DISTINCT spotify_playlist_id, genre_name FROM cohort_facts WHERE genre_name IN (SELECT genre_name FROM allowed))
UNION ALL
SELECT 'cohort_artist_exposure', count(*) FROM (SELECT DISTINCT spotify_playlist_id, artist_name FROM cohort_facts)
