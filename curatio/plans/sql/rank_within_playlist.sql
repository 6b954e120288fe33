-- Categories of each user playlist ranked by exposure.
SELECT dimension, spotify_playlist_id, category, track_count,
       CAST(row_number() OVER (PARTITION BY dimension, spotify_playlist_id ORDER BY track_count DESC, category ASC NULLS LAST) AS INTEGER) AS rank
FROM long
