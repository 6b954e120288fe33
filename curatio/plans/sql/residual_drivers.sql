-- The fifteen categories with the largest summed absolute residuals per dimension.
SELECT dimension, CAST(rank AS INTEGER) AS rank, category, abs_residual_sum FROM (
    SELECT dimension, category, sum(abs(observed - expected) / sqrt(expected)) AS abs_residual_sum,
           row_number() OVER (PARTITION BY dimension ORDER BY round(sum(abs(observed - expected) / sqrt(expected)), 9) DESC, category) AS rank
    FROM grid GROUP BY dimension, category
) WHERE rank <= 15
