SELECT a.item_id, b.item_id AS neighbor_id, list_dot_product(a.features, b.features) / (a.norm * b.norm) AS sim
FROM directed_vectors a JOIN directed_vectors b ON a.item_id <> b.item_id
WHERE sim >= 0.6
