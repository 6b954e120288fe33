-- Model tracks joined into songs by shared track ids, through any chain.
WITH RECURSIVE ids AS (
    SELECT DISTINCT spotify_track_id, canonical_track_id FROM canon WHERE canonical_track_id IS NOT NULL AND spotify_track_id IS NOT NULL
),
pairs AS (
    SELECT DISTINCT a.canonical_track_id AS a, b.canonical_track_id AS b FROM ids a JOIN ids b USING (spotify_track_id)
),
reached AS (
    SELECT a, b FROM pairs
    UNION
    SELECT r.a, p.b FROM reached r JOIN pairs p ON r.b = p.a
)
SELECT a AS canonical_track_id, min(b) AS song_id, count(*) AS song_tracks FROM reached GROUP BY a HAVING count(*) > 1
