-- Raw track rows that break a key, reference or length rule, one row per rule.
SELECT src_pos, 'null_track_key' AS reason FROM canon WHERE canonical_track_id IS NULL
UNION ALL
SELECT src_pos, 'unknown_playlist' FROM canon c WHERE c.playlist_id_1 IS NULL OR c.playlist_id_1 NOT IN (SELECT spotify_playlist_id FROM playlists WHERE spotify_playlist_id IS NOT NULL)
UNION ALL
SELECT src_pos, 'unknown_artist' FROM canon c WHERE c.artist_name IS NULL OR c.artist_name NOT IN (SELECT artist_name FROM artists)
UNION ALL
SELECT src_pos, 'name_too_long' FROM canon WHERE length(track_name) > 255
UNION ALL
SELECT src_pos, 'album_name_too_long' FROM canon WHERE length(album_name) > 255
