-- One row per item with a track over every page fetch, artist ids and names joined.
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
)
SELECT playlist_id, page_no, fetched_at, position, t.id AS track_id, t.name AS track_name, t.uri AS track_uri,
       t.external_urls.spotify AS spotify_url,
       COALESCE(array_to_string(ids, ', '), '') AS artist_ids, COALESCE(array_to_string(names, ', '), '') AS artist_names,
       COALESCE(ids, []) AS artist_id_list,
       t.album.id AS album_id, t.album.name AS album_name, t.album.release_date AS release_date, playlist_name
FROM flat
