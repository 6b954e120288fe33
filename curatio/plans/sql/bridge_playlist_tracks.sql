-- Model playlists linked to canonical tracks.
SELECT DISTINCT c.playlist_id_1 AS spotify_playlist_id, c.canonical_track_id FROM canon c SEMI JOIN playlists p ON c.playlist_id_1 = p.spotify_playlist_id WHERE c.canonical_track_id IS NOT NULL
