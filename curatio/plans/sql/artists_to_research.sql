-- Artists without a nationality: what their entries lack, and where they are heard.
WITH entries AS (
    SELECT lower(regexp_replace(artist_name, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g')) AS name_key,
           bool_or(regexp_matches(COALESCE(nationality, ''), '[^/\t\n\v\f\r \x{85}\p{Z}]')) AS held
    FROM raw_artist_nationalities GROUP BY 1
)
SELECT a.artist_name, CASE WHEN any_value(e.name_key) IS NULL THEN 'no_entry' WHEN bool_or(e.held) THEN 'unknown_nationality' ELSE 'no_nationality' END AS reason,
       count(DISTINCT t.canonical_track_id) AS tracks, count(DISTINCT p.spotify_playlist_id) AS playlists
FROM artists a
LEFT JOIN entries e ON e.name_key = a.name_key
LEFT JOIN artist_tracks t ON t.artist_name = a.artist_name
LEFT JOIN playlist_tracks p ON p.canonical_track_id = t.canonical_track_id
WHERE a.artist_name NOT IN (SELECT artist_name FROM artist_nationalities)
GROUP BY a.artist_name
