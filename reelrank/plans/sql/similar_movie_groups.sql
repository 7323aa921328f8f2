WITH RECURSIVE links AS (
    SELECT item_id, neighbor_id, sim FROM item_similarities
    UNION
    SELECT neighbor_id, item_id, sim FROM item_similarities
), reached AS (
    SELECT DISTINCT item_id, item_id AS origin FROM links
    UNION
    SELECT neighbor_id, origin FROM reached JOIN links USING (item_id) WHERE sim >= 0.9 AND origin < neighbor_id
)
SELECT item_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY item_id
