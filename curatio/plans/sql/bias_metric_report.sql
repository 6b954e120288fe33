-- Per-playlist concentration in percent, rounded half to even for display.
SELECT dimension, spotify_playlist_id, playlist_name, total, top_total,
       round_even(100 * observed, 2) AS observed_pct, round_even(100 * expected, 2) AS expected_pct,
       round_even(100 * (observed - expected), 2) AS delta_pct,
       round_even(CASE WHEN expected = 0 THEN NULL ELSE observed / expected END, 2) AS ratio
FROM concentration
