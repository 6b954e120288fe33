-- All and African-artist tracks per release year from 1960.
SELECT * FROM comparison
