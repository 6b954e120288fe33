-- The year comparison as one row per year and track type.
SELECT year, 'all_tracks' AS track_type, all_tracks AS tracks FROM comparison
UNION ALL SELECT year, 'african_tracks', african_tracks FROM comparison
