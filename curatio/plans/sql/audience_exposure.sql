-- Categories' shares of exposure and of the followers that playlists split over their categories.
WITH reach AS (
    SELECT dimension, category, spotify_playlist_id, track_count,
           COALESCE(number_of_followers, 0) * track_count / sum(track_count) OVER (PARTITION BY dimension, spotify_playlist_id) AS reached
    FROM long JOIN playlists USING (spotify_playlist_id) WHERE category IS NOT NULL
)
SELECT dimension, category, count(DISTINCT spotify_playlist_id) AS playlists,
       sum(track_count) / sum(sum(track_count)) OVER (PARTITION BY dimension) AS exposure_share,
       sum(reached) / NULLIF(sum(sum(reached)) OVER (PARTITION BY dimension), 0) AS audience_share
FROM reach GROUP BY dimension, category
