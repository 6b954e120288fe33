-- Expected CR10 per dimension over all user exposure.
SELECT dimension, 10 AS k, top_total, total, CASE WHEN total = 0 THEN 0.0 ELSE top_total / total END AS cr FROM expected
