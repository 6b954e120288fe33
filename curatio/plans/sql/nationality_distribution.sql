-- Fact rows per user playlist and nationality.
SELECT * FROM nationality_dist
