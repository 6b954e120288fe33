-- Distinct non-null user playlist names per dimension.
SELECT DISTINCT dimension, playlist_name FROM long WHERE playlist_name IS NOT NULL
