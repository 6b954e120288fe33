-- User-playlist tracks whose artists span one or several nationalities.
SELECT CASE WHEN n > 1 THEN 'Cross-national' ELSE 'Single-national' END AS label, count(*) AS tracks
FROM (SELECT canonical_track_id, count(DISTINCT nationality) AS n FROM user_facts WHERE nationality IS NOT NULL GROUP BY 1)
GROUP BY 1
