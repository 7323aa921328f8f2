WITH recent AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS age
    FROM valid_events QUALIFY age <= 20
), offered AS (
    SELECT user_id, neighbor_id AS item_id FROM recent JOIN index_edges USING (item_id) WHERE age = 1
    EXCEPT
    SELECT user_id, item_id FROM recent
), scored AS (
    SELECT c.user_id, c.item_id,
        avg(sim * rating) + log2(greatest(count_if(rating >= 3), 1)) - log2(greatest(count_if(rating < 3), 1)) AS score
    FROM recent h JOIN index_edges n USING (item_id)
    JOIN offered c ON c.user_id = h.user_id AND c.item_id = n.neighbor_id
    WHERE sim > 0.7 GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id)::INT AS rank,
    item_id, score
FROM scored QUALIFY rank <= 20
