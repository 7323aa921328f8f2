SELECT side, entity_id, generate_subscripts(features, 1)::INT AS dim, unnest(features) AS weight
FROM (
    SELECT 'user' AS side, user_id AS entity_id, features FROM user_vectors
    UNION ALL
    SELECT 'item', item_id, features FROM item_vectors
)
