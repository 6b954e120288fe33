-- Canonical tracks paired with every playlist id of their playlist name.
SELECT DISTINCT c.canonical_track_id, p.spotify_playlist_id
FROM canon c JOIN playlists p ON c.playlist_name = p.playlist_name
WHERE c.canonical_track_id IS NOT NULL
