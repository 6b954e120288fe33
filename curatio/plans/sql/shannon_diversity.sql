-- Shannon diversity of exposure within each user playlist.
SELECT dimension, spotify_playlist_id, any_value(playlist_name) AS playlist_name, count(*) AS categories,
       -sum(p * ln(p)) AS h
FROM (
    SELECT *, track_count / sum(track_count) OVER (PARTITION BY dimension, spotify_playlist_id) AS p
    FROM long WHERE track_count > 0
) GROUP BY dimension, spotify_playlist_id
