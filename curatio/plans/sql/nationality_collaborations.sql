-- Pairs of nationalities on one track, and whether two different artists bring them.
WITH brought AS (SELECT DISTINCT canonical_track_id, artist_name, nationality FROM user_facts WHERE nationality IS NOT NULL)
SELECT a.nationality AS nationality_a, b.nationality AS nationality_b, count(DISTINCT canonical_track_id) AS tracks,
       count(DISTINCT CASE WHEN a.artist_name <> b.artist_name THEN canonical_track_id END) AS joint_tracks
FROM brought a JOIN brought b USING (canonical_track_id)
WHERE a.nationality < b.nationality
GROUP BY 1, 2
