-- Concentration and Gini of the exposure that is left without each playlist, counted anew for every one.
WITH names AS (SELECT DISTINCT dimension, spotify_playlist_id FROM long WHERE category IS NOT NULL),
others AS (
    SELECT n.dimension, n.spotify_playlist_id, l.category, sum(l.track_count) AS x
    FROM names n JOIN long l ON l.dimension = n.dimension AND l.spotify_playlist_id <> n.spotify_playlist_id
    WHERE l.category IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dimension, spotify_playlist_id ORDER BY x, category) AS i,
           count(*) OVER (PARTITION BY dimension, spotify_playlist_id) AS m
    FROM others
)
SELECT dimension, spotify_playlist_id,
       COALESCE(sum(x) FILTER (WHERE i > m - 10) / sum(x), 0.0) AS cr_without,
       COALESCE(sum((2 * i - m - 1) * x) / (any_value(m) * sum(x)), 0.0) AS gini_without
FROM names LEFT JOIN ranked USING (dimension, spotify_playlist_id)
GROUP BY ALL
