-- Playlists with a known owner that is not the platform.
SELECT * FROM user_playlists
