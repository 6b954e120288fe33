-- Playlists with and without a track by an African-national artist.
SELECT total AS total_playlists, with_region, total - with_region AS without_region,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * with_region / total END AS pct_with_region
FROM (
    SELECT (SELECT count(*) FROM playlists) AS total,
           (SELECT count(DISTINCT spotify_playlist_id) FROM playlist_tracks
            WHERE canonical_track_id IN (SELECT canonical_track_id FROM region_track_ids)) AS with_region
)
