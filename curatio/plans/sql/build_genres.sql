-- The distinct cleaned genre tokens.
SELECT DISTINCT genre_name FROM genre_tokens
