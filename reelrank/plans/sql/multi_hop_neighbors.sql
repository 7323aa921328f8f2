WITH RECURSIVE paths AS (
    SELECT item_id, neighbor_id, sim AS strength, 1 AS hops
    FROM index_edges QUALIFY count(*) OVER (PARTITION BY item_id) < 20
    UNION ALL
    SELECT p.item_id, e.neighbor_id, strength * sim, hops + 1
    FROM paths p JOIN index_edges e ON e.item_id = p.neighbor_id WHERE hops < 3
)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY round(max(strength), 6) DESC, neighbor_id)::INT AS rank,
    neighbor_id, max(strength) AS strength, min(hops) AS hops
FROM paths WHERE item_id <> neighbor_id GROUP BY item_id, neighbor_id QUALIFY rank <= 20
