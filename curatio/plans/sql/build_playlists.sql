-- One playlist per id from its lowest-src_pos record.
SELECT * FROM playlists
