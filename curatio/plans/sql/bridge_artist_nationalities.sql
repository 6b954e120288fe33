-- Model artists linked to model nationalities from the slash-separated input.
WITH tokens AS (
    SELECT lower(regexp_replace(artist_name, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g')) AS artist_key, unnest(list_filter(list_transform(string_split(nationality, '/'), lambda t: regexp_replace(t, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g')), lambda t: t <> '')) AS token
    FROM raw_artist_nationalities
)
SELECT DISTINCT a.artist_name, n.nationality
FROM tokens t
JOIN artists a ON t.artist_key = a.name_key
JOIN nationalities n ON lower(rtrim(t.token)) = lower(rtrim(n.nationality))
