WITH newest AS (
    SELECT user_id, first(item_id ORDER BY epoch_s DESC NULLS LAST, item_id) AS item_id FROM valid_ratings GROUP BY 1
), offered AS (
    SELECT user_id, neighbor_id AS item_id, t.item_id AS trigger_item_id
    FROM newest t JOIN index_edges USING (item_id)
), scored AS (
    SELECT c.user_id, c.item_id, trigger_item_id,
        avg(sim * rating) + log2(greatest(count_if(rating >= 3), 1)) - log2(greatest(count_if(rating < 3), 1)) AS score
    FROM valid_ratings h
    JOIN index_edges n USING (item_id)
    JOIN (FROM offered ANTI JOIN valid_ratings USING (user_id, item_id)) c
        ON c.user_id = h.user_id AND c.item_id = n.neighbor_id
    WHERE sim > 0.7 GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id)::INT AS rank,
    item_id, score, trigger_item_id
FROM scored QUALIFY rank <= 20
