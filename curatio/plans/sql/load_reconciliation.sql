-- The first outcome that applies to each input row of the model load, counted.
WITH entries AS (
    SELECT lower(regexp_replace(artist_name, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g')) AS artist_key,
           list_filter(list_transform(string_split(nationality, '/'), lambda t: lower(rtrim(regexp_replace(t, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g')))), lambda t: t <> '') AS tokens
    FROM raw_artist_nationalities
),
outcomes AS (
    SELECT 'raw_tracks' AS table_name,
           CASE WHEN canonical_track_id IS NULL THEN 'no_track_key'
                WHEN playlist_id_1 IS NULL OR playlist_id_1 NOT IN (SELECT spotify_playlist_id FROM playlists WHERE spotify_playlist_id IS NOT NULL) THEN 'unknown_playlist'
                WHEN artist_name NOT IN (SELECT artist_name FROM artists) THEN 'other_artist_spelling' ELSE 'loaded' END AS outcome
    FROM canon
    UNION ALL
    SELECT 'raw_playlists', CASE WHEN row_number() OVER (PARTITION BY spotify_playlist_id ORDER BY src_pos) = 1 THEN 'loaded' ELSE 'repeated' END
    FROM raw_playlists
    UNION ALL
    SELECT 'countries', CASE WHEN blank THEN 'no_nationality'
                             WHEN row_number() OVER (PARTITION BY blank, lower(rtrim(nationality)) ORDER BY src_pos) = 1 THEN 'loaded' ELSE 'repeated' END
    FROM (SELECT *, nationality IS NULL OR regexp_full_match(nationality, '[\t\n\v\f\r \x{85}\p{Z}]*') AS blank FROM countries)
    UNION ALL
    SELECT 'raw_artist_nationalities',
           CASE WHEN COALESCE(len(tokens), 0) = 0 THEN 'no_nationality'
                WHEN artist_key IS NULL OR artist_key NOT IN (SELECT name_key FROM artists) THEN 'unknown_artist'
                WHEN NOT list_has_any(tokens, (SELECT list(lower(rtrim(nationality))) FROM nationalities)) THEN 'unknown_nationality' ELSE 'loaded' END
    FROM entries
)
SELECT table_name, outcome, count(*) AS rows FROM outcomes GROUP BY ALL
