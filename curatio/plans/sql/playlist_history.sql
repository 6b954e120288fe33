-- Versions of each playlist: its last known values after every hit, where they differ from those of the fetch before.
WITH hits AS (
    SELECT fetched_at, batch_no, page_no, keyword, generate_subscripts(playlists.items, 1) AS position, unnest(playlists.items) AS hit
    FROM playlist_search_pages
),
known AS (
    SELECT hit.id AS playlist_id, fetched_at, batch_no, page_no, keyword, position,
           last_value(hit.name IGNORE NULLS) OVER w AS name, last_value(hit.owner.display_name IGNORE NULLS) OVER w AS owner,
           last_value(hit.tracks.total IGNORE NULLS) OVER w AS tracks_count, last_value(hit.followers.total IGNORE NULLS) OVER w AS saves_count,
           last_value(hit.public IGNORE NULLS) OVER w AS is_public
    FROM hits WHERE hit.id IS NOT NULL AND hit.name IS NOT NULL
    WINDOW w AS (PARTITION BY hit.id ORDER BY fetched_at, batch_no, page_no, keyword, position ROWS UNBOUNDED PRECEDING)
),
states AS (
    SELECT * FROM known
    QUALIFY row_number() OVER (PARTITION BY playlist_id, fetched_at ORDER BY batch_no DESC, page_no DESC, keyword DESC, position DESC) = 1
),
begun AS (
    SELECT * FROM states
    WINDOW p AS (PARTITION BY playlist_id ORDER BY fetched_at)
    QUALIFY row_number() OVER p = 1 OR name IS DISTINCT FROM lag(name) OVER p OR owner IS DISTINCT FROM lag(owner) OVER p
        OR tracks_count IS DISTINCT FROM lag(tracks_count) OVER p OR saves_count IS DISTINCT FROM lag(saves_count) OVER p
        OR is_public IS DISTINCT FROM lag(is_public) OVER p
)
SELECT playlist_id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY playlist_id ORDER BY fetched_at) AS valid_to,
       name, owner, tracks_count, saves_count, is_public
FROM begun
