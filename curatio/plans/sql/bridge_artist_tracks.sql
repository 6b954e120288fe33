-- Canonical tracks linked to model artists by exact artist name.
SELECT DISTINCT c.canonical_track_id, c.artist_name FROM canon c SEMI JOIN artists a ON c.artist_name = a.artist_name WHERE c.canonical_track_id IS NOT NULL
