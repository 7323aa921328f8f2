SELECT user_id, item_id, list_dot_product(u.features, i.features) AS score
FROM user_vectors u CROSS JOIN item_vectors i
