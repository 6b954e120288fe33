-- Each distinct track id with the sorted union of its artists' looked-up genres, or Unknown.
WITH entries AS (
    SELECT playlist_id, page_no, fetched_at, playlist_name,
           CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position,
           unnest(items) AS it
    FROM playlist_item_pages
),
flat AS (
    SELECT playlist_id, page_no, fetched_at, position, it.track AS t, playlist_name,
           list_filter(list_transform(it.track.artists, lambda a: a.id), lambda x: x IS NOT NULL) AS ids,
           list_filter(list_transform(it.track.artists, lambda a: a.name), lambda x: x IS NOT NULL) AS names
    FROM entries
    WHERE it.track IS NOT NULL
),
lookup_entries AS (SELECT unnest(artists) AS a FROM artist_lookups),
artist_genres AS (
    SELECT DISTINCT a.id AS artist_id, unnest(a.genres) AS genre FROM lookup_entries WHERE a IS NOT NULL AND a.id IS NOT NULL
),
track_artists AS (SELECT DISTINCT t.id AS track_id, unnest(ids) AS artist_id FROM flat WHERE t.id IS NOT NULL),
track_genres AS (
    SELECT ta.track_id, string_agg(DISTINCT g.genre, ', ' ORDER BY g.genre) AS genres
    FROM track_artists ta JOIN artist_genres g USING (artist_id) WHERE g.genre IS NOT NULL GROUP BY 1
)
SELECT tr.track_id, COALESCE(g.genres, 'Unknown') AS genres
FROM (SELECT DISTINCT t.id AS track_id FROM flat WHERE t.id IS NOT NULL) tr
LEFT JOIN track_genres g USING (track_id)
