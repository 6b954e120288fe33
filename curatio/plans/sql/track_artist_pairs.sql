-- Distinct (canonical_track_id, artist_name) pairs.
SELECT DISTINCT canonical_track_id, artist_name FROM canon WHERE canonical_track_id IS NOT NULL
