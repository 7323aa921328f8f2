SELECT item_id, count(o.sim) AS n_old, count(n.sim) AS n_new, count(o.sim + n.sim) AS n_shared,
    n_shared / count(*) AS jaccard
FROM index_edges o FULL JOIN model_neighbors n USING (item_id, neighbor_id)
GROUP BY item_id
