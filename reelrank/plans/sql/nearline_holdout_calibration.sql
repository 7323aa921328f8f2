WITH scored AS (
    SELECT h.user_id, neighbor_id AS item_id,
        avg(sim * rating) + log2(greatest(count_if(rating >= 3), 1)) - log2(greatest(count_if(rating < 3), 1)) AS score
    FROM valid_ratings h JOIN index_edges USING (item_id)
    SEMI JOIN valid_holdout t ON t.user_id = h.user_id AND t.item_id = neighbor_id
    WHERE sim > 0.7 GROUP BY h.user_id, neighbor_id
)
SELECT floor(round(score, 6))::INT AS score_band, count(*) AS n_rows, avg(score) AS mean_score,
    avg(rating) AS mean_rating, avg((rating >= 3)::INT) AS like_share
FROM valid_holdout JOIN scored USING (user_id, item_id)
GROUP BY score_band
