SELECT e.item_id, list(e.neighbor_id ORDER BY e.rank) AS neighbor_ids,
    (SELECT count(*) FROM item_similarities s WHERE s.item_id = e.item_id) - count(*) AS n_cut,
    min(e.sim) AS min_sim,
    count(*) FILTER (e.sim > 0.7) AS n_strong,
    count(*) FILTER (back.item_id IS NULL) AS n_one_way
FROM index_edges e LEFT JOIN index_edges back ON back.item_id = e.neighbor_id AND back.neighbor_id = e.item_id
GROUP BY e.item_id
