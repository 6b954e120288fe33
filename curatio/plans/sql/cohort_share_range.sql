-- Lowest and highest cohort share of each top category.
SELECT dimension, category, min(share) AS min_share, max(share) AS max_share FROM top_shares GROUP BY ALL
