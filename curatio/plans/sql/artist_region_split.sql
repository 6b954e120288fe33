-- Artists with African, other or both kinds of nationality.
SELECT count(*) FILTER (WHERE has_african AND NOT has_other) AS only_african,
       count(*) FILTER (WHERE has_african AND has_other) AS mixed,
       count(*) FILTER (WHERE has_other AND NOT has_african) AS only_other,
       count(*) FILTER (WHERE has_african) AS any_african
FROM (
    SELECT artist_name, bool_or(is_african_nationality = 'African') AS has_african,
           bool_or(country_code IS NOT NULL AND is_african_nationality <> 'African') AS has_other
    FROM african_links GROUP BY artist_name
)
