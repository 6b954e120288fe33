-- The most common number of genres per track.
SELECT * FROM histogram ORDER BY tracks DESC, genre_count LIMIT 1
