-- The crawl in the shape of the raw playlist and track tables; put before the shared definitions, it takes their place.
WITH raw_playlists AS (
    SELECT id AS spotify_playlist_id, name AS playlist_name, owner AS playlist_owner, tracks AS number_of_tracks,
           followers AS number_of_followers, url AS spotify_playlist_url, is_public,
           row_number() OVER (ORDER BY batch_no, page_no, position) AS src_pos
    FROM (
        SELECT batch_no, page_no, position, hit.id AS id, hit.name AS name, hit.owner.display_name AS owner,
               COALESCE(hit.tracks.total, 0) AS tracks, COALESCE(hit.followers.total, 0) AS followers,
               hit.external_urls.spotify AS url, COALESCE(hit.public, false) AS is_public
        FROM (SELECT batch_no, page_no, generate_subscripts(playlists.items, 1) AS position, unnest(playlists.items) AS hit FROM playlist_search_pages)
        WHERE hit.name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY hit.external_urls.spotify ORDER BY batch_no, page_no, position) = 1
    ) WHERE id IS NOT NULL
),
crawled_items AS (
    SELECT fetched_at, playlist_id, playlist_name, page_no, position, item.track AS t FROM (
        SELECT fetched_at, playlist_id, playlist_name, page_no, generate_subscripts(items, 1) AS position, unnest(items) AS item FROM (
            SELECT * FROM playlist_item_pages
            QUALIFY row_number() OVER (PARTITION BY playlist_id, page_no ORDER BY fetched_at DESC) = 1
        )
    ) WHERE item.track IS NOT NULL
),
looked_up AS (
    SELECT DISTINCT a.id AS artist_id, unnest(a.genres) AS genre FROM (SELECT unnest(artists) AS a FROM artist_lookups) WHERE a.id IS NOT NULL
),
found_genres AS (
    SELECT playlist_id, page_no, position, string_agg(DISTINCT genre, ', ') AS genres
    FROM (SELECT playlist_id, page_no, position, unnest(t.artists).id AS artist_id FROM crawled_items) JOIN looked_up USING (artist_id)
    GROUP BY ALL
),
raw_tracks AS (
    SELECT row_number() OVER (ORDER BY fetched_at, playlist_id, page_no, position, artist_no) AS src_pos,
           t.id AS spotify_track_id, t.name AS track_name, artist.name AS artist_name, t.album.name AS album_name,
           t.album.id AS spotify_album_id, t.album.release_date AS release_date, COALESCE(genres, 'Unknown') AS genre_name,
           playlist_name, playlist_id AS playlist_id_1, 0 AS batch_no, fetched_at
    FROM (
        SELECT * EXCLUDE (listed), generate_subscripts(listed, 1) AS artist_no, unnest(listed) AS artist
        FROM (SELECT *, CASE WHEN len(t.artists) > 0 THEN t.artists ELSE [NULL] END AS listed FROM crawled_items)
    ) LEFT JOIN found_genres USING (playlist_id, page_no, position)
),
