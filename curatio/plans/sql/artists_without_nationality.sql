-- Model artists without a nationality link.
SELECT count(*) AS artists FROM artists WHERE artist_name NOT IN (SELECT artist_name FROM artist_nationalities)
