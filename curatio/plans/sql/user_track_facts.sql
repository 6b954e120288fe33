-- Exposure facts of user-curated playlists, one row per playlist, track, artist, nationality and genre.
SELECT spotify_playlist_id, playlist_name, canonical_track_id, track_name, artist_name, nationality, country_code, release_date, is_african_nationality, genre_name FROM user_facts
