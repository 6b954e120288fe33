-- Unweighted means of per-playlist concentration per dimension.
SELECT dimension, count(*) AS playlists, any_value(expected) AS expected, avg(observed) AS mean_observed,
       avg(observed - expected) AS mean_delta, avg(CASE WHEN expected = 0 THEN NULL ELSE observed / expected END) AS mean_ratio
FROM concentration GROUP BY dimension
