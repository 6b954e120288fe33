-- Gini coefficient of the exposure values of each user playlist name.
SELECT dimension, playlist_name, count(*) AS values,
       CASE WHEN sum(x) <= 1e-8 THEN 0.0 ELSE sum((2 * i - m - 1) * x) / (any_value(m) * sum(x)) END AS gini
FROM (
    SELECT dimension, playlist_name, track_count AS x,
           row_number() OVER (PARTITION BY dimension, playlist_name ORDER BY track_count) AS i,
           count(*) OVER (PARTITION BY dimension, playlist_name) AS m
    FROM long WHERE playlist_name IS NOT NULL
) GROUP BY dimension, playlist_name
