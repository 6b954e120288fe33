-- Row counts of the model's entities; albums counted by distinct name.
SELECT (SELECT count(*) FROM artists) AS artists, (SELECT count(*) FROM tracks) AS tracks,
       (SELECT count(*) FROM playlists) AS playlists, (SELECT count(DISTINCT album_name) FROM albums) AS albums,
       (SELECT count(*) FROM genres) AS genres, (SELECT count(*) FROM nationalities) AS nationalities
