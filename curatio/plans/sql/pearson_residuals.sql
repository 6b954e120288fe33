-- Pearson residual of every playlist x kept category cell, zero cells included.
SELECT dimension, spotify_playlist_id, category, CAST(observed AS BIGINT) AS observed, expected, (observed - expected) / sqrt(expected) AS residual FROM grid
