-- Dense ids from 1 for the genre table in genre name order.
SELECT genre_name, CAST(row_number() OVER (ORDER BY genre_name) AS BIGINT) AS genre_id FROM (SELECT DISTINCT genre_name FROM genre_tokens)
