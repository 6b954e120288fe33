-- Tracks by African-national artists per release year.
SELECT * FROM region_years
