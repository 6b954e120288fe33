-- Fact rows per playlist of either cohort and African nationality.
SELECT playlist_type, spotify_playlist_id, playlist_name, nationality, count(*) AS track_count
FROM cohort_facts WHERE is_african_nationality = 'African' GROUP BY ALL
