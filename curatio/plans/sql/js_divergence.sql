-- Jensen-Shannon divergence (base 2) between the user and algorithmic distributions.
WITH kept_cells AS (
    SELECT c.* FROM cohort_cells c SEMI JOIN (
        SELECT dimension, category FROM cohort_cells GROUP BY ALL
        HAVING sum(n) >= CASE dimension WHEN 'artist' THEN 10 ELSE 5 END
    ) k ON c.dimension = k.dimension AND c.category = k.category
),
pq AS (
    SELECT dimension, category,
           COALESCE(sum(n) FILTER (WHERE playlist_type = 'User'), 0) AS u,
           COALESCE(sum(n) FILTER (WHERE playlist_type = 'Algorithmic'), 0) AS a
    FROM kept_cells GROUP BY ALL
),
probs AS (
    SELECT dimension, category, u / NULLIF(sum(u) OVER (PARTITION BY dimension), 0) AS p,
           a / NULLIF(sum(a) OVER (PARTITION BY dimension), 0) AS q
    FROM pq
)
SELECT dimension,
       CASE WHEN bool_or(p IS NULL OR q IS NULL) THEN NULL ELSE
           0.5 * sum(CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0 END)
         + 0.5 * sum(CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0 END) END AS js,
       count(*) AS n_categories,
       CASE WHEN bool_or(p IS NULL OR q IS NULL) THEN 'insufficient_data' ELSE 'ok' END AS status
FROM probs GROUP BY dimension
