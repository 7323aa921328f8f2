WITH RECURSIVE nodes AS (
    SELECT item_id, count(*) OVER () AS n, item_id NOT IN (SELECT item_id FROM index_edges) AS is_dead_end
    FROM (SELECT item_id FROM item_similarities UNION SELECT neighbor_id FROM item_similarities)
), shares AS (
    SELECT item_id, neighbor_id, sim / sum(sim) OVER (PARTITION BY item_id) AS share, 0::DOUBLE AS leak FROM index_edges
    UNION ALL
    SELECT item_id, item_id, 0, is_dead_end::INT / n FROM nodes
), walk AS (
    SELECT 0 AS step, item_id, n, 1 / n AS weight FROM nodes
    UNION ALL
    SELECT step + 1, neighbor_id, n, 0.85 * (sum(weight * share) + sum(sum(weight * leak)) OVER ()) + 0.15 / n
    FROM walk JOIN shares USING (item_id) WHERE step < 20 GROUP BY step, neighbor_id, n
)
SELECT item_id, weight, (SELECT count(*) FROM index_edges e WHERE e.neighbor_id = walk.item_id) AS in_degree
FROM walk WHERE step = 20
