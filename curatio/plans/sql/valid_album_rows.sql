-- Rows naming an album by both name and id.
SELECT src_pos, spotify_album_id, album_name FROM valid
