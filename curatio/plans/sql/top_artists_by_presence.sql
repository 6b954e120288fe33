-- The twenty artist-nationality pairs present in the most playlists.
SELECT CAST(row_number() OVER (ORDER BY playlists DESC, artist_name ASC NULLS LAST, nationality ASC NULLS LAST) AS INTEGER) AS rank,
       artist_name, nationality, playlists
FROM (
    SELECT a.artist_name, an.nationality, COALESCE(p.playlists, 0) AS playlists
    FROM artists a
    LEFT JOIN artist_nationalities an ON an.artist_name = a.artist_name
    LEFT JOIN (
        SELECT atr.artist_name, count(DISTINCT pt.spotify_playlist_id) AS playlists
        FROM artist_tracks atr JOIN playlist_tracks pt USING (canonical_track_id) GROUP BY 1
    ) p ON p.artist_name = a.artist_name
)
QUALIFY rank <= 20
