SELECT d.*,
    CASE
        WHEN l.item_id IS NULL THEN 'inserted'
        WHEN d.imdb_id IS DISTINCT FROM l.imdb_id OR d.tmdb_id IS DISTINCT FROM l.tmdb_id THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM delivered_links d LEFT JOIN movie_links l ON d.item_id = l.item_id
UNION ALL
SELECT *, 'kept' FROM movie_links ANTI JOIN delivered_links USING (item_id)
