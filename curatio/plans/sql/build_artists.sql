-- One artist per lower-cased, right-trimmed name, spelled as its first row.
SELECT name_key, artist_name FROM artists
