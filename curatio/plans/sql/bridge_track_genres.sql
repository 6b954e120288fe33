-- Canonical tracks linked to the genres of all their rows.
SELECT DISTINCT c.canonical_track_id, g.genre_name FROM canon c JOIN genre_tokens g USING (src_pos) WHERE c.canonical_track_id IS NOT NULL
