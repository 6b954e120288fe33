-- Odds ratios of African nationalities between the cohorts, crude and pooled over release years.
WITH entries AS (
    SELECT c.playlist_type = 'User' AS by_user, pt.canonical_track_id, COALESCE(year(t.release_date), -1) AS year
    FROM playlist_tracks pt JOIN classified c USING (spotify_playlist_id) JOIN tracks t USING (canonical_track_id)
),
brought AS (
    SELECT DISTINCT canonical_track_id, nationality FROM artist_tracks JOIN african_links USING (artist_name)
    WHERE is_african_nationality = 'African'
),
counts AS (
    SELECT n.nationality, e.year,
           count(*) FILTER (WHERE e.by_user AND b.nationality IS NOT NULL) AS a, count(*) FILTER (WHERE e.by_user AND b.nationality IS NULL) AS b,
           count(*) FILTER (WHERE NOT e.by_user AND b.nationality IS NOT NULL) AS c, count(*) FILTER (WHERE NOT e.by_user AND b.nationality IS NULL) AS d
    FROM entries e CROSS JOIN (SELECT DISTINCT nationality FROM brought) n
    LEFT JOIN brought b ON b.canonical_track_id = e.canonical_track_id AND b.nationality = n.nationality
    GROUP BY ALL
)
SELECT nationality, CAST(sum(a) AS BIGINT) AS user_tracks, CAST(sum(c) AS BIGINT) AS algorithmic_tracks,
       sum(a) * sum(d) / NULLIF(sum(b) * sum(c), 0) AS crude_odds_ratio,
       sum(a * d / (a + b + c + d)) / NULLIF(sum(b * c / (a + b + c + d)), 0) AS odds_ratio
FROM counts GROUP BY nationality HAVING sum(a) + sum(c) > 0
