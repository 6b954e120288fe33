-- Model tracks per release year.
SELECT * FROM years
