-- Exposure facts of all playlists with their cohort.
SELECT playlist_type, spotify_playlist_id, playlist_name, canonical_track_id, track_name, artist_name, nationality, country_code, is_african_nationality, genre_name FROM cohort_facts
