-- Tracks per number of genres.
SELECT * FROM histogram
