-- The overview page's data-quality and coverage figures, one row per metric.
WITH split AS (
    SELECT artist_name, bool_or(is_african_nationality = 'African') AS has_african,
           bool_or(country_code IS NOT NULL AND is_african_nationality <> 'African') AS has_other
    FROM african_links GROUP BY artist_name
),
presence AS (
    SELECT (SELECT count(*) FROM playlists) AS total,
           (SELECT count(DISTINCT spotify_playlist_id) FROM playlist_tracks
            WHERE canonical_track_id IN (SELECT canonical_track_id FROM region_track_ids)) AS with_region
),
cross_counts AS (
    SELECT canonical_track_id, count(DISTINCT nationality) AS n FROM user_facts WHERE nationality IS NOT NULL GROUP BY 1
)
SELECT 'artists' AS metric, CAST((SELECT count(*) FROM artists) AS DOUBLE) AS value
UNION ALL
SELECT 'tracks' AS metric, CAST((SELECT count(*) FROM tracks) AS DOUBLE) AS value
UNION ALL
SELECT 'playlists' AS metric, CAST((SELECT count(*) FROM playlists) AS DOUBLE) AS value
UNION ALL
SELECT 'albums' AS metric, CAST((SELECT count(DISTINCT album_name) FROM albums) AS DOUBLE) AS value
UNION ALL
SELECT 'genres' AS metric, CAST((SELECT count(*) FROM genres) AS DOUBLE) AS value
UNION ALL
SELECT 'nationalities' AS metric, CAST((SELECT count(*) FROM nationalities) AS DOUBLE) AS value
UNION ALL
SELECT 'tracks_per_artist' AS metric, CAST((SELECT (SELECT count(*) FROM artist_tracks) / NULLIF((SELECT count(*) FROM artists), 0)) AS DOUBLE) AS value
UNION ALL
SELECT 'genres_per_track' AS metric, CAST((SELECT (SELECT count(*) FROM track_genres) / NULLIF((SELECT count(*) FROM tracks), 0)) AS DOUBLE) AS value
UNION ALL
SELECT 'tracks_per_playlist' AS metric, CAST((SELECT (SELECT count(*) FROM playlist_tracks) / NULLIF((SELECT count(*) FROM playlists), 0)) AS DOUBLE) AS value
UNION ALL
SELECT 'missing_artist_names' AS metric, CAST((SELECT count(*) FROM artists WHERE COALESCE(trim(artist_name, ' '), '') = '') AS DOUBLE) AS value
UNION ALL
SELECT 'missing_track_names' AS metric, CAST((SELECT count(*) FROM tracks WHERE COALESCE(trim(track_name, ' '), '') = '') AS DOUBLE) AS value
UNION ALL
SELECT 'missing_genre_names' AS metric, CAST((SELECT count(*) FROM genres WHERE COALESCE(trim(genre_name, ' '), '') = '') AS DOUBLE) AS value
UNION ALL
SELECT 'only_african' AS metric, CAST((SELECT count(*) FILTER (WHERE has_african AND NOT has_other) FROM split) AS DOUBLE) AS value
UNION ALL
SELECT 'mixed' AS metric, CAST((SELECT count(*) FILTER (WHERE has_african AND has_other) FROM split) AS DOUBLE) AS value
UNION ALL
SELECT 'only_other' AS metric, CAST((SELECT count(*) FILTER (WHERE has_other AND NOT has_african) FROM split) AS DOUBLE) AS value
UNION ALL
SELECT 'any_african' AS metric, CAST((SELECT count(*) FILTER (WHERE has_african) FROM split) AS DOUBLE) AS value
UNION ALL
SELECT 'total_playlists' AS metric, CAST((SELECT total FROM presence) AS DOUBLE) AS value
UNION ALL
SELECT 'with_region' AS metric, CAST((SELECT with_region FROM presence) AS DOUBLE) AS value
UNION ALL
SELECT 'without_region' AS metric, CAST((SELECT total - with_region FROM presence) AS DOUBLE) AS value
UNION ALL
SELECT 'pct_with_region' AS metric, CAST((SELECT CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * with_region / total END FROM presence) AS DOUBLE) AS value
UNION ALL
SELECT 'unknown_genre_tracks' AS metric, CAST((SELECT count(DISTINCT canonical_track_id) FROM track_genres WHERE lower(trim(genre_name, ' ')) = 'unknown') AS DOUBLE) AS value
UNION ALL
SELECT 'artists_without_nationality' AS metric, CAST((SELECT count(*) FROM artists WHERE artist_name NOT IN (SELECT artist_name FROM artist_nationalities)) AS DOUBLE) AS value
UNION ALL
SELECT 'cross_national_tracks' AS metric, CAST((SELECT count(*) FILTER (WHERE n > 1) FROM cross_counts) AS DOUBLE) AS value
UNION ALL
SELECT 'single_national_tracks' AS metric, CAST((SELECT count(*) FILTER (WHERE n <= 1) FROM cross_counts) AS DOUBLE) AS value
UNION ALL
SELECT 'modal_genre_count' AS metric, CAST((SELECT genre_count FROM histogram ORDER BY tracks DESC, genre_count LIMIT 1) AS DOUBLE) AS value
