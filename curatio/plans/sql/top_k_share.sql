-- The ten most exposed categories per dimension as shares of those ten.
SELECT dimension, CAST(r AS INTEGER) AS rank, category, CAST(x AS BIGINT) AS track_count,
       x / sum(x) OVER (PARTITION BY dimension) AS share
FROM (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY x DESC, category) AS r FROM cat_totals)
WHERE r <= 10
