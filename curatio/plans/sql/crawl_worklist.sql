-- What is left to fetch, by listing every page that each playlist needs.
WITH kept AS (
    SELECT * FROM playlist_item_pages QUALIFY rank() OVER (PARTITION BY playlist_id, page_no ORDER BY fetched_at DESC) = 1
),
ends AS (
    SELECT playlist_id, max(page_no) AS last, max_by(more, page_no) AS more
    FROM (SELECT playlist_id, page_no, bool_or(next IS NOT NULL) AS more FROM kept GROUP BY ALL) GROUP BY playlist_id
),
needed AS (
    SELECT playlist_id, unnest(range(0, last + CASE WHEN more THEN 2 ELSE 1 END)) AS page_no FROM ends
    UNION
    SELECT hit.id, 0 FROM (SELECT unnest(playlists.items) AS hit FROM playlist_search_pages) WHERE hit.id IS NOT NULL AND hit.name IS NOT NULL
)
SELECT 'playlist' AS kind, playlist_id AS id, CAST(min(page_no) AS BIGINT) AS next_page
FROM needed ANTI JOIN kept USING (playlist_id, page_no) GROUP BY playlist_id
UNION ALL
SELECT DISTINCT 'artist', id, CAST(NULL AS BIGINT)
FROM (SELECT unnest(item.track.artists).id AS id FROM (SELECT unnest(items) AS item FROM kept))
WHERE id IS NOT NULL AND id NOT IN (SELECT a.id FROM (SELECT unnest(artists) AS a FROM artist_lookups) WHERE a.id IS NOT NULL)
