-- Distinct tracks and share of fact rows per user playlist and artist.
SELECT * FROM artist_dist
