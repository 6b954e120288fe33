-- The twenty allow-listed genres (jazz excluded) with the most tracks.
SELECT CAST(row_number() OVER (ORDER BY tracks DESC, genre_name) AS INTEGER) AS rank, genre_name, tracks
FROM (
    -- the regional genre allow-list without jazz
    SELECT genre_name, count(*) AS tracks FROM track_genres WHERE genre_name IN ('3 step', 'african gospel', 'afro adura', 'afro house', 'afro r&b', 'afro soul', 'afro tech', 'afrobeat', 'afrobeats', 'afropiano', 'afropop', 'afroswing', 'alternative r&b', 'alté', 'amapiano', 'asakaa', 'azonto', 'bacardi', 'bikutsi', 'bongo', 'bongo flava', 'bongo piano', 'christian alternative rock', 'coupé décalé', 'ethiopian jazz', 'french r&b', 'fújì', 'gengetone', 'ghanaian hip hop', 'gnawa', 'gospel', 'gospel r&b', 'gqom', 'highlife', 'hiplife', 'kizomba', 'kuduro', 'lo-fi', 'lo-fi beats', 'mahraganat', 'maskandi', 'moroccan chaabi', 'moroccan pop', 'moroccan rap', 'ndombolo', 'nigerian drill', 'pop urbaine', 'private school piano', 'rap', 'rap ivoire', 'raï', 'rumba congolaise', 'singeli', 'sufi', 'traditional music', 'tribal house') GROUP BY 1
)
QUALIFY rank <= 20
