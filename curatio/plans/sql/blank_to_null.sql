-- raw_tracks with empty and whitespace-only text cells as null.
SELECT * FROM clean
