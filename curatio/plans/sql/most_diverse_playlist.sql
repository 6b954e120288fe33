-- The user playlist with the highest Shannon diversity per dimension.
WITH shannon AS (
SELECT dimension, spotify_playlist_id, any_value(playlist_name) AS playlist_name, count(*) AS categories,
       -sum(p * ln(p)) AS h
FROM (
    SELECT *, track_count / sum(track_count) OVER (PARTITION BY dimension, spotify_playlist_id) AS p
    FROM long WHERE track_count > 0
) GROUP BY dimension, spotify_playlist_id
)
SELECT dimension, spotify_playlist_id, playlist_name, h FROM shannon
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY round(h, 9) DESC, spotify_playlist_id) = 1
