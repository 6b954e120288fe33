-- Gini coefficient of category totals per dimension.
SELECT dimension, count(*) AS categories,
       CASE WHEN sum(x) <= 1e-8 THEN 0.0 ELSE sum((2 * i - m - 1) * x) / (any_value(m) * sum(x)) END AS gini
FROM (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY x) AS i, count(*) OVER (PARTITION BY dimension) AS m FROM cat_totals)
GROUP BY dimension
