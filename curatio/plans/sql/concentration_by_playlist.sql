-- Observed CR10 per user playlist against the expected CR10.
SELECT dimension, spotify_playlist_id, playlist_name, total, top_total, observed, expected,
       observed - expected AS delta, CASE WHEN expected = 0 THEN NULL ELSE observed / expected END AS ratio
FROM concentration
