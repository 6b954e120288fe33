-- The first hit of each url (null urls one group) in (batch_no, page_no, position) order.
WITH hits AS (
    SELECT batch_no, page_no,
           CAST(generate_subscripts(playlists.items, 1) - 1 AS INTEGER) AS position,
           unnest(playlists.items) AS hit
    FROM playlist_search_pages
),
flat AS (
    SELECT batch_no, page_no, position,
           hit.id AS playlist_id, hit.name AS name, hit.owner.display_name AS owner,
           CAST(COALESCE(hit.tracks.total, 0) AS BIGINT) AS tracks_count,
           hit.external_urls.spotify AS url,
           CAST(COALESCE(hit.followers.total, 0) AS BIGINT) AS saves_count,
           COALESCE(hit.public, false) AS is_public
    FROM hits
    WHERE hit IS NOT NULL AND hit.name IS NOT NULL
)
SELECT url, batch_no, page_no, position, playlist_id, name, owner, tracks_count, saves_count, is_public
FROM flat
QUALIFY row_number() OVER (PARTITION BY url ORDER BY batch_no, page_no, position) = 1
