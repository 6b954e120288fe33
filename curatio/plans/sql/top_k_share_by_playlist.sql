-- Per user playlist name, the ten most exposed categories as shares of those ten.
SELECT dimension, playlist_name, CAST(r AS INTEGER) AS rank, category, CAST(x AS BIGINT) AS track_count,
       x / sum(x) OVER (PARTITION BY dimension, playlist_name) AS share
FROM (
    SELECT dimension, playlist_name, category, sum(track_count) AS x,
           row_number() OVER (PARTITION BY dimension, playlist_name ORDER BY sum(track_count) DESC, category) AS r
    FROM long WHERE category IS NOT NULL AND playlist_name IS NOT NULL
    GROUP BY dimension, playlist_name, category
)
WHERE r <= 10
