SELECT *, has_vector AND in_catalog AND n_neighbors > 0 AS covered
FROM (
    SELECT item_id,
        (SELECT count(*) FROM valid_ratings r WHERE r.item_id = m.item_id) AS n_ratings,
        (SELECT count(*) FROM valid_events e WHERE e.item_id = m.item_id) AS n_events,
        item_id IN (SELECT item_id FROM directed_vectors) AS has_vector,
        (SELECT count(*) FROM item_similarities s WHERE s.item_id = m.item_id) AS n_neighbors,
        item_id IN (SELECT item_id FROM movies) AS in_catalog
    FROM (SELECT item_id FROM valid_ratings UNION SELECT item_id FROM valid_events) m
)
