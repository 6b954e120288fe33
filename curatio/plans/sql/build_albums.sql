-- One album per source album id from its first valid row.
SELECT spotify_album_id, album_name, CASE WHEN regexp_full_match(CASE length(regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g')) WHEN 4 THEN regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') || '-01-01' WHEN 7 THEN regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') || '-01' ELSE regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') END, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(CASE length(regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g')) WHEN 4 THEN regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') || '-01-01' WHEN 7 THEN regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') || '-01' ELSE regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') END, 1, 4) <> '0000' THEN CAST(try_strptime(CASE length(regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g')) WHEN 4 THEN regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') || '-01-01' WHEN 7 THEN regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') || '-01' ELSE regexp_replace(release_date, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g') END, '%Y-%m-%d') AS DATE) END AS release_date FROM valid
QUALIFY row_number() OVER (PARTITION BY spotify_album_id ORDER BY src_pos) = 1
