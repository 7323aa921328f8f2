WITH known AS (SELECT item_id FROM item_similarities UNION SELECT neighbor_id FROM item_similarities)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(sim, 6) DESC, neighbor_id)::INT AS rank,
    neighbor_id, sim, is_added
FROM (
    SELECT item_id, neighbor_id, sim, false AS is_added FROM item_similarities
    UNION ALL
    SELECT *, true FROM cosine_pairs WHERE item_id NOT IN (FROM known) OR neighbor_id NOT IN (FROM known)
)
QUALIFY rank <= 100
