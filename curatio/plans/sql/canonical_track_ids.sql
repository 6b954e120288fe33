-- Each row's canonical id: the first id of its exact (track_name, artist_name).
SELECT src_pos, canonical_track_id FROM canon
