-- Distinct allowed genres in user playlists per release year.
SELECT CAST(year(release_date) AS INTEGER) AS year, count(DISTINCT genre_name) AS genres
FROM dated WHERE release_date IS NOT NULL GROUP BY 1
