-- Top-20 categories' shares of each cohort's exposure.
SELECT * FROM top_shares
