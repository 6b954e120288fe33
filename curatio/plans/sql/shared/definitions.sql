-- Tables that the reference queries share: cleaned rows, the model, its facts and distributions, and statistics of them.
WITH clean AS (
    SELECT src_pos,
        CASE WHEN regexp_full_match(spotify_track_id, '[\t\n\v\f\r \x{85}\p{Z}]*') THEN NULL ELSE spotify_track_id END AS spotify_track_id,
        CASE WHEN regexp_full_match(track_name, '[\t\n\v\f\r \x{85}\p{Z}]*') THEN NULL ELSE track_name END AS track_name,
        CASE WHEN regexp_full_match(artist_name, '[\t\n\v\f\r \x{85}\p{Z}]*') THEN NULL ELSE artist_name END AS artist_name,
        CASE WHEN regexp_full_match(album_name, '[\t\n\v\f\r \x{85}\p{Z}]*') THEN NULL ELSE album_name END AS album_name,
        CASE WHEN regexp_full_match(spotify_album_id, '[\t\n\v\f\r \x{85}\p{Z}]*') THEN NULL ELSE spotify_album_id END AS spotify_album_id,
        CASE WHEN regexp_full_match(release_date, '[\t\n\v\f\r \x{85}\p{Z}]*') THEN NULL ELSE release_date END AS release_date,
        CASE WHEN regexp_full_match(genre_name, '[\t\n\v\f\r \x{85}\p{Z}]*') THEN NULL ELSE genre_name END AS genre_name,
        CASE WHEN regexp_full_match(playlist_name, '[\t\n\v\f\r \x{85}\p{Z}]*') THEN NULL ELSE playlist_name END AS playlist_name,
        CASE WHEN regexp_full_match(playlist_id_1, '[\t\n\v\f\r \x{85}\p{Z}]*') THEN NULL ELSE playlist_id_1 END AS playlist_id_1,
        batch_no, fetched_at
    FROM raw_tracks
),
keys AS (
    SELECT track_name, artist_name, arg_min(spotify_track_id, src_pos) AS canonical_track_id
    FROM clean
    WHERE track_name IS NOT NULL AND artist_name IS NOT NULL AND spotify_track_id IS NOT NULL
    GROUP BY track_name, artist_name
),
canon AS (
    SELECT c.*, k.canonical_track_id FROM clean c LEFT JOIN keys k USING (track_name, artist_name)
),
playlists AS (
    SELECT CASE WHEN regexp_full_match(spotify_playlist_id, '[\t\n\v\f\r \x{85}\p{Z}]*') THEN NULL ELSE spotify_playlist_id END AS spotify_playlist_id, CASE WHEN regexp_full_match(playlist_name, '[\t\n\v\f\r \x{85}\p{Z}]*') THEN NULL ELSE playlist_name END AS playlist_name, CASE WHEN regexp_full_match(playlist_owner, '[\t\n\v\f\r \x{85}\p{Z}]*') THEN NULL ELSE playlist_owner END AS playlist_owner, number_of_tracks, number_of_followers, CASE WHEN regexp_full_match(spotify_playlist_url, '[\t\n\v\f\r \x{85}\p{Z}]*') THEN NULL ELSE spotify_playlist_url END AS spotify_playlist_url, is_public
    FROM raw_playlists
    QUALIFY row_number() OVER (PARTITION BY spotify_playlist_id ORDER BY src_pos) = 1
),
artists AS (
    SELECT lower(rtrim(artist_name)) AS name_key, arg_min(artist_name, src_pos) AS artist_name
    FROM clean WHERE artist_name IS NOT NULL
    GROUP BY 1
),
nationalities AS (
    SELECT nationality, country_name, country_code FROM (
        SELECT src_pos, CASE WHEN regexp_full_match(nationality, '[\t\n\v\f\r \x{85}\p{Z}]*') THEN NULL ELSE nationality END AS nationality, CASE WHEN regexp_full_match(country_name, '[\t\n\v\f\r \x{85}\p{Z}]*') THEN NULL ELSE country_name END AS country_name, CASE WHEN regexp_full_match(country_code, '[\t\n\v\f\r \x{85}\p{Z}]*') THEN NULL ELSE country_code END AS country_code
        FROM countries
    ) WHERE nationality IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(rtrim(nationality)) ORDER BY src_pos) = 1
),
genre_tokens AS (
    SELECT src_pos, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS token_no, unnest(toks) AS genre_name
    FROM (
        SELECT src_pos, list_filter(list_transform(string_split(genre_name, ','), lambda t: lower(regexp_replace(t, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g'))), lambda t: t <> '') AS toks
        FROM raw_tracks
    )
),
valid AS (SELECT * FROM clean WHERE album_name IS NOT NULL AND spotify_album_id IS NOT NULL),
tracks AS (
    SELECT canonical_track_id, track_name, CASE WHEN regexp_full_match(CASE length(regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g')) WHEN 4 THEN regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') || '-01-01' WHEN 7 THEN regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') || '-01' ELSE regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') END, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(CASE length(regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g')) WHEN 4 THEN regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') || '-01-01' WHEN 7 THEN regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') || '-01' ELSE regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') END, 1, 4) <> '0000' THEN CAST(try_strptime(CASE length(regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g')) WHEN 4 THEN regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') || '-01-01' WHEN 7 THEN regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') || '-01' ELSE regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') END, '%Y-%m-%d') AS DATE) END AS release_date FROM canon
    WHERE canonical_track_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY canonical_track_id ORDER BY src_pos) = 1
),
albums AS (
    SELECT spotify_album_id, album_name FROM valid
    QUALIFY row_number() OVER (PARTITION BY spotify_album_id ORDER BY src_pos) = 1
),
genres AS (SELECT DISTINCT genre_name FROM genre_tokens),
artist_tracks AS (
    SELECT DISTINCT c.canonical_track_id, c.artist_name FROM canon c SEMI JOIN artists a ON c.artist_name = a.artist_name
    WHERE c.canonical_track_id IS NOT NULL
),
playlist_tracks AS (
    SELECT DISTINCT c.playlist_id_1 AS spotify_playlist_id, c.canonical_track_id FROM canon c
    SEMI JOIN playlists p ON c.playlist_id_1 = p.spotify_playlist_id
    WHERE c.canonical_track_id IS NOT NULL
),
track_genres AS (
    SELECT DISTINCT c.canonical_track_id, g.genre_name FROM canon c JOIN genre_tokens g USING (src_pos)
    WHERE c.canonical_track_id IS NOT NULL
),
nationality_tokens AS (
    SELECT lower(regexp_replace(artist_name, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g')) AS artist_key,
           unnest(list_filter(list_transform(string_split(nationality, '/'), lambda t: regexp_replace(t, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g')), lambda t: t <> '')) AS token
    FROM raw_artist_nationalities
),
artist_nationalities AS (
    SELECT DISTINCT a.artist_name, n.nationality
    FROM nationality_tokens t
    JOIN artists a ON t.artist_key = a.name_key
    JOIN nationalities n ON lower(rtrim(t.token)) = lower(rtrim(n.nationality))
),
flagged AS (
    -- regional country codes: the African UN member states except SZ, plus NAM
    SELECT nationality, country_code,
           CASE WHEN country_code IN ('AO', 'BF', 'BI', 'BJ', 'BW', 'CD', 'CF', 'CG', 'CI', 'CM', 'CV', 'DJ', 'DZ', 'EG', 'ER', 'ET', 'GA', 'GH', 'GM', 'GN', 'GQ', 'GW', 'KE', 'KM', 'LR', 'LS', 'LY', 'MA', 'MG', 'ML', 'MR', 'MU', 'MW', 'MZ', 'NA', 'NE', 'NG', 'RW', 'SC', 'SD', 'SL', 'SN', 'SO', 'SS', 'ST', 'TD', 'TG', 'TN', 'TZ', 'UG', 'ZA', 'ZM', 'ZW', 'NAM') THEN 'African' ELSE 'non_African' END AS is_african_nationality
    FROM nationalities
),
allowed AS (
    -- the regional genre allow-list
    SELECT genre_name FROM genres WHERE genre_name IN ('3 step', 'african gospel', 'afro adura', 'afro house', 'afro r&b', 'afro soul', 'afro tech', 'afrobeat', 'afrobeats', 'afropiano', 'afropop', 'afroswing', 'alternative r&b', 'alté', 'amapiano', 'asakaa', 'azonto', 'bacardi', 'bikutsi', 'bongo', 'bongo flava', 'bongo piano', 'christian alternative rock', 'coupé décalé', 'ethiopian jazz', 'french r&b', 'fújì', 'gengetone', 'ghanaian hip hop', 'gnawa', 'gospel', 'gospel r&b', 'gqom', 'highlife', 'hiplife', 'jazz', 'kizomba', 'kuduro', 'lo-fi', 'lo-fi beats', 'mahraganat', 'maskandi', 'moroccan chaabi', 'moroccan pop', 'moroccan rap', 'ndombolo', 'nigerian drill', 'pop urbaine', 'private school piano', 'rap', 'rap ivoire', 'raï', 'rumba congolaise', 'singeli', 'sufi', 'traditional music', 'tribal house')
),
classified AS (
    SELECT spotify_playlist_id, playlist_name, playlist_owner,
           CASE WHEN lower(rtrim(playlist_owner)) = 'spotify' THEN 'Algorithmic' ELSE 'User' END AS playlist_type
    FROM playlists
),
user_playlists AS (
    SELECT spotify_playlist_id, playlist_name, playlist_owner FROM playlists
    WHERE playlist_owner IS NOT NULL AND lower(rtrim(playlist_owner)) <> 'spotify'
),
cohort_facts AS (
    SELECT p.playlist_type, p.spotify_playlist_id, p.playlist_name, t.canonical_track_id, t.track_name, atr.artist_name,
           f.nationality, f.country_code, t.release_date,
           COALESCE(f.is_african_nationality, 'non_African') AS is_african_nationality, tg.genre_name,
           p.spotify_playlist_id IN (SELECT spotify_playlist_id FROM user_playlists) AS is_user
    FROM classified p
    JOIN playlist_tracks pt ON pt.spotify_playlist_id = p.spotify_playlist_id
    JOIN tracks t ON t.canonical_track_id = pt.canonical_track_id
    JOIN artist_tracks atr ON atr.canonical_track_id = t.canonical_track_id
    LEFT JOIN artist_nationalities an ON an.artist_name = atr.artist_name
    LEFT JOIN flagged f ON f.nationality = an.nationality
    LEFT JOIN track_genres tg ON tg.canonical_track_id = t.canonical_track_id
),
user_facts AS (SELECT * FROM cohort_facts WHERE is_user),
nationality_dist AS (
    SELECT spotify_playlist_id, playlist_name, nationality, count(*) AS track_count
    FROM user_facts GROUP BY ALL
),
genre_dist AS (
    SELECT spotify_playlist_id, playlist_name, genre_name, track_count, fact_rows / sum(fact_rows) OVER (PARTITION BY spotify_playlist_id) AS proportion FROM (
        SELECT spotify_playlist_id, playlist_name, genre_name, count(DISTINCT canonical_track_id) AS track_count, count(*) AS fact_rows
        FROM user_facts WHERE genre_name IN (SELECT genre_name FROM allowed) GROUP BY ALL)
),
artist_dist AS (
    SELECT spotify_playlist_id, playlist_name, artist_name, track_count, fact_rows / sum(fact_rows) OVER (PARTITION BY spotify_playlist_id) AS proportion FROM (
        SELECT spotify_playlist_id, playlist_name, artist_name, count(DISTINCT canonical_track_id) AS track_count, count(*) AS fact_rows
        FROM user_facts GROUP BY ALL)
),
long AS (
    SELECT 'nationality' AS dimension, spotify_playlist_id, playlist_name, nationality AS category, track_count FROM nationality_dist
    UNION ALL SELECT 'genre', spotify_playlist_id, playlist_name, genre_name, track_count FROM genre_dist
    UNION ALL SELECT 'artist', spotify_playlist_id, playlist_name, artist_name, track_count FROM artist_dist
),
cat_totals AS (
    SELECT dimension, category, sum(track_count) AS x FROM long WHERE category IS NOT NULL GROUP BY ALL
),
expected AS (
    SELECT dimension, CAST(sum(x) FILTER (WHERE r <= 10) AS BIGINT) AS top_total, CAST(sum(x) AS BIGINT) AS total
    FROM (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY x DESC, category) AS r FROM cat_totals)
    GROUP BY dimension
),
by_playlist AS (
    SELECT l.dimension, l.spotify_playlist_id, any_value(l.playlist_name) AS playlist_name,
           CAST(sum(l.track_count) AS BIGINT) AS total,
           CAST(sum(l.track_count) FILTER (WHERE l.r <= 10) AS BIGINT) AS top_total
    FROM (SELECT *, row_number() OVER (PARTITION BY dimension, spotify_playlist_id ORDER BY track_count DESC) AS r FROM long) l
    GROUP BY l.dimension, l.spotify_playlist_id
),
concentration AS (
    SELECT b.dimension, b.spotify_playlist_id, b.playlist_name, b.total, b.top_total,
           b.top_total / b.total AS observed,
           CASE WHEN e.total = 0 THEN 0.0 ELSE e.top_total / e.total END AS expected
    FROM by_playlist b JOIN expected e USING (dimension)
),
kept AS (
    SELECT dimension, category FROM cat_totals
    WHERE x >= CASE dimension WHEN 'artist' THEN 20 ELSE 5 END
),
cells AS (
    SELECT l.dimension, l.spotify_playlist_id, l.category, CAST(sum(l.track_count) AS BIGINT) AS n
    FROM long l SEMI JOIN kept k ON l.dimension = k.dimension AND l.category = k.category
    WHERE l.spotify_playlist_id IS NOT NULL
    GROUP BY ALL HAVING sum(l.track_count) > 0
),
row_totals AS (SELECT dimension, spotify_playlist_id, sum(n) AS r FROM cells GROUP BY ALL),
col_totals AS (SELECT dimension, category, sum(n) AS c FROM cells GROUP BY ALL),
sizes AS (
    SELECT dimension, sum(r) AS total, count(*) AS n_rows, (SELECT count(*) FROM col_totals c WHERE c.dimension = rt.dimension) AS n_cols
    FROM row_totals rt GROUP BY dimension
),
grid AS (
    SELECT rt.dimension, rt.spotify_playlist_id, ct.category, COALESCE(cl.n, 0) AS observed, rt.r * ct.c / s.total AS expected
    FROM row_totals rt
    JOIN col_totals ct ON ct.dimension = rt.dimension
    JOIN sizes s ON s.dimension = rt.dimension AND s.n_rows >= 2 AND s.n_cols >= 2
    LEFT JOIN cells cl ON cl.dimension = rt.dimension AND cl.spotify_playlist_id = rt.spotify_playlist_id AND cl.category = ct.category
),
cohort_long AS (
    -- per playlist: fact rows for nationality, distinct tracks for genre and artist
    SELECT 'nationality' AS dimension, playlist_type, nationality AS category, count(*) AS track_count
    FROM cohort_facts WHERE is_african_nationality = 'African' GROUP BY playlist_type, spotify_playlist_id, nationality
    UNION ALL
    SELECT 'genre', playlist_type, genre_name, count(DISTINCT canonical_track_id) FROM cohort_facts
    WHERE genre_name IN (SELECT genre_name FROM allowed) GROUP BY playlist_type, spotify_playlist_id, genre_name
    UNION ALL
    SELECT 'artist', playlist_type, artist_name, count(DISTINCT canonical_track_id) FROM cohort_facts
    GROUP BY playlist_type, spotify_playlist_id, artist_name
),
cohort_cells AS (
    SELECT dimension, playlist_type, category, sum(track_count) AS n FROM cohort_long WHERE category IS NOT NULL GROUP BY ALL
),
shares AS (
    SELECT c.dimension, c.playlist_type, c.category, CAST(c.n AS BIGINT) AS n,
           c.n / sum(c.n) OVER (PARTITION BY c.dimension, c.playlist_type) AS share
    FROM cohort_cells c
),
top_categories AS (
    SELECT dimension, category FROM (
        SELECT dimension, category, row_number() OVER (PARTITION BY dimension ORDER BY sum(n) DESC, category) AS r
        FROM cohort_cells GROUP BY dimension, category
    ) WHERE r <= 20
),
top_shares AS (SELECT s.* FROM shares s SEMI JOIN top_categories t ON s.dimension = t.dimension AND s.category = t.category),
african_links AS (
    SELECT an.artist_name, an.nationality, f.country_code, f.is_african_nationality
    FROM artist_nationalities an JOIN flagged f ON f.nationality = an.nationality
),
region_track_ids AS (
    SELECT DISTINCT canonical_track_id FROM artist_tracks
    WHERE artist_name IN (SELECT artist_name FROM african_links WHERE is_african_nationality = 'African')
),
years AS (SELECT CAST(year(release_date) AS INTEGER) AS year, count(*) AS tracks FROM tracks WHERE release_date IS NOT NULL GROUP BY 1),
region_years AS (
    SELECT CAST(year(release_date) AS INTEGER) AS year, count(*) AS tracks FROM tracks
    WHERE release_date IS NOT NULL AND canonical_track_id IN (SELECT canonical_track_id FROM region_track_ids) GROUP BY 1
),
comparison AS (
    SELECT COALESCE(a.year, r.year) AS year, a.tracks AS all_tracks, r.tracks AS african_tracks
    FROM years a FULL OUTER JOIN region_years r ON a.year = r.year
    WHERE COALESCE(a.year, r.year) >= 1960
),
histogram AS (
    SELECT genre_count, count(*) AS tracks FROM (
        SELECT t.canonical_track_id, count(tg.genre_name) AS genre_count
        FROM tracks t LEFT JOIN track_genres tg USING (canonical_track_id) GROUP BY 1
    ) GROUP BY genre_count
),
dated AS (
    SELECT spotify_playlist_id, genre_name, release_date FROM user_facts
    WHERE genre_name IN (SELECT genre_name FROM allowed)
    GROUP BY ALL
)
