-- One row per stripped, lower-cased, non-empty genre token.
SELECT src_pos, token_no, genre_name FROM genre_tokens
