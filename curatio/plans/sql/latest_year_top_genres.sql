-- The five allowed genres with most rows in the latest release year.
SELECT CAST(row_number() OVER (ORDER BY rows DESC, genre_name) AS INTEGER) AS rank, year, genre_name, rows
FROM (
    SELECT CAST(year(release_date) AS INTEGER) AS year, genre_name, count(*) AS rows FROM dated
    WHERE release_date IS NOT NULL
      AND year(release_date) = (SELECT max(year(release_date)) FROM dated WHERE release_date IS NOT NULL)
    GROUP BY ALL
)
QUALIFY rank <= 5
