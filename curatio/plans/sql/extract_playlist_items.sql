-- The flat track extract: items of each page's latest fetch, with the sorted union of their artists' genres.
WITH latest AS (
    SELECT * FROM playlist_item_pages
    QUALIFY row_number() OVER (PARTITION BY playlist_id, page_no ORDER BY fetched_at DESC) = 1
),
entries AS (
    SELECT playlist_id, page_no, playlist_name,
           CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position,
           unnest(items) AS it
    FROM latest
),
rows AS (
    SELECT playlist_id, page_no, position, playlist_name, it.track AS t,
           list_filter(list_transform(it.track.artists, lambda a: a.id), lambda x: x IS NOT NULL) AS ids,
           list_filter(list_transform(it.track.artists, lambda a: a.name), lambda x: x IS NOT NULL) AS names
    FROM entries
    WHERE it.track IS NOT NULL
),
lookup_entries AS (
    SELECT unnest(artists) AS a FROM artist_lookups
),
artist_genres AS (
    SELECT DISTINCT a.id AS artist_id, unnest(a.genres) AS genre
    FROM lookup_entries
    WHERE a IS NOT NULL AND a.id IS NOT NULL
),
item_artists AS (
    SELECT playlist_id, page_no, position, unnest(ids) AS artist_id FROM rows
),
item_genres AS (
    SELECT i.playlist_id, i.page_no, i.position, string_agg(DISTINCT g.genre, ', ' ORDER BY g.genre) AS genres
    FROM item_artists i JOIN artist_genres g ON i.artist_id = g.artist_id
    WHERE g.genre IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT r.playlist_id, r.page_no, r.position,
       r.t.id AS track_id, r.t.name AS track_name, r.t.uri AS track_uri, r.t.external_urls.spotify AS spotify_url,
       COALESCE(array_to_string(r.ids, ', '), '') AS artist_ids,
       COALESCE(array_to_string(r.names, ', '), '') AS artist_names,
       r.t.album.id AS album_id, r.t.album.name AS album_name, r.t.album.release_date AS release_date,
       r.playlist_name,
       COALESCE(g.genres, 'Unknown') AS genres
FROM rows r
LEFT JOIN item_genres g USING (playlist_id, page_no, position)
