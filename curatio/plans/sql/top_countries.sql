-- The ten African countries with the most linked artists.
SELECT CAST(row_number() OVER (ORDER BY artists DESC, country_name ASC NULLS LAST, nationality ASC NULLS LAST) AS INTEGER) AS rank,
       country_name, country_code, nationality, artists
FROM (
    SELECT n.country_name, n.country_code, n.nationality, count(DISTINCT an.artist_name) AS artists
    FROM nationalities n JOIN flagged f USING (nationality) JOIN artist_nationalities an ON an.nationality = n.nationality
    WHERE f.is_african_nationality = 'African'
    GROUP BY ALL
)
QUALIFY rank <= 10
