SELECT d.*,
    CASE
        WHEN m.item_id IS NULL THEN 'inserted'
        WHEN d.title IS DISTINCT FROM m.title OR d.genres IS DISTINCT FROM m.genres THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM delivered_movies d LEFT JOIN movies m ON d.item_id = m.item_id
UNION ALL
SELECT *, 'kept' FROM movies ANTI JOIN delivered_movies USING (item_id)
