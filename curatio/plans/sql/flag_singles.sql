-- Rows whose stripped, lower-cased track name equals the album name.
SELECT src_pos, COALESCE(lower(regexp_replace(track_name, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g')) = lower(regexp_replace(album_name, '^[\t\n\v\f\r \x{85}\p{Z}]+|[\t\n\v\f\r \x{85}\p{Z}]+$', '', 'g')), false) AS is_single FROM clean
