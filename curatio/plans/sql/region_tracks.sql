-- Tracks with at least one African-national artist.
SELECT * FROM region_track_ids
