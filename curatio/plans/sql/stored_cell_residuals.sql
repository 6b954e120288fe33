-- Pearson residuals of the stored cells of the pruned matrix.
SELECT dimension, spotify_playlist_id, category, CAST(observed AS BIGINT) AS observed, expected, (observed - expected) / sqrt(expected) AS residual FROM grid WHERE observed > 0
