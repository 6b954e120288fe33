-- The twenty artists contributing most to the cohort-by-artist chi-square.
WITH kept_cells AS (
    SELECT c.* FROM cohort_cells c SEMI JOIN (
        SELECT dimension, category FROM cohort_cells GROUP BY ALL
        HAVING sum(n) >= CASE dimension WHEN 'artist' THEN 10 ELSE 5 END
    ) k ON c.dimension = k.dimension AND c.category = k.category
),
art AS (SELECT playlist_type, category, n FROM kept_cells WHERE dimension = 'artist'),
art_rows AS (SELECT playlist_type, sum(n) AS r FROM art GROUP BY 1),
art_cols AS (SELECT category, sum(n) AS c FROM art GROUP BY 1),
art_grid AS (
    SELECT ro.playlist_type, co.category, COALESCE(a.n, 0) AS o, ro.r * co.c / (SELECT sum(n) FROM art) AS e
    FROM art_rows ro CROSS JOIN art_cols co
    LEFT JOIN art a ON a.playlist_type = ro.playlist_type AND a.category = co.category
    WHERE (SELECT count(*) FROM art_rows) >= 2 AND (SELECT count(*) FROM art_cols) >= 2
)
SELECT CAST(row_number() OVER (ORDER BY round(contribution, 9) DESC, artist_name) AS INTEGER) AS rank, artist_name, contribution
FROM (SELECT category AS artist_name, sum((o - e) * (o - e) / e) AS contribution FROM art_grid GROUP BY 1)
QUALIFY rank <= 20
