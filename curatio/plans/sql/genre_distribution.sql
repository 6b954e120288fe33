-- Distinct tracks and share of allowed-genre fact rows per user playlist and genre.
SELECT * FROM genre_dist
