-- Bridge rows per entity: tracks per artist, genres per track, tracks per playlist.
SELECT (SELECT count(*) FROM artist_tracks) / NULLIF((SELECT count(*) FROM artists), 0) AS tracks_per_artist,
       (SELECT count(*) FROM track_genres) / NULLIF((SELECT count(*) FROM tracks), 0) AS genres_per_track,
       (SELECT count(*) FROM playlist_tracks) / NULLIF((SELECT count(*) FROM playlists), 0) AS tracks_per_playlist
