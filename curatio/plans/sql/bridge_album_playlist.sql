-- Model albums linked to the playlists that contain them.
SELECT DISTINCT v.spotify_album_id, v.playlist_id_1 AS spotify_playlist_id FROM valid v SEMI JOIN playlists p ON v.playlist_id_1 = p.spotify_playlist_id
