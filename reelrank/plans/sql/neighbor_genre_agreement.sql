WITH named AS (
    SELECT item_id, list(DISTINCT genre) AS genres
    FROM (SELECT item_id, unnest(string_split(lower(genres), '|')) AS genre FROM movies)
    WHERE genre NOT IN ('', '(no genres listed)') GROUP BY item_id
)
SELECT CASE WHEN sim >= 0.9 THEN 9 WHEN sim >= 0.8 THEN 8 WHEN sim >= 0.7 THEN 7 ELSE 6 END AS sim_band,
    count(*) AS n_pairs,
    count(*) FILTER (list_has_any(a.genres, b.genres)) AS n_agreeing,
    avg(len(list_intersect(a.genres, b.genres)) / list_unique(a.genres || b.genres)) AS mean_jaccard
FROM item_similarities s JOIN named a ON a.item_id = s.item_id JOIN named b ON b.item_id = s.neighbor_id
GROUP BY sim_band
