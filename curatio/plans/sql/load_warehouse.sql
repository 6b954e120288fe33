-- Row counts of the eleven model tables.
WITH album_playlist AS (
    SELECT DISTINCT v.spotify_album_id, v.playlist_id_1 AS spotify_playlist_id FROM valid v
    SEMI JOIN playlists p ON v.playlist_id_1 = p.spotify_playlist_id
)
SELECT 'playlists' AS table_name, count(*) AS rows FROM playlists
UNION ALL
SELECT 'tracks' AS table_name, count(*) AS rows FROM tracks
UNION ALL
SELECT 'albums' AS table_name, count(*) AS rows FROM albums
UNION ALL
SELECT 'artists' AS table_name, count(*) AS rows FROM artists
UNION ALL
SELECT 'nationalities' AS table_name, count(*) AS rows FROM nationalities
UNION ALL
SELECT 'genres' AS table_name, count(*) AS rows FROM genres
UNION ALL
SELECT 'artist_tracks' AS table_name, count(*) AS rows FROM artist_tracks
UNION ALL
SELECT 'playlist_tracks' AS table_name, count(*) AS rows FROM playlist_tracks
UNION ALL
SELECT 'track_genres' AS table_name, count(*) AS rows FROM track_genres
UNION ALL
SELECT 'artist_nationalities' AS table_name, count(*) AS rows FROM artist_nationalities
UNION ALL
SELECT 'album_playlist', count(*) FROM album_playlist
