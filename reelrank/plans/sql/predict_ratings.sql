SELECT user_id, item_id, list_dot_product(u.features, i.features) AS prediction,
    CASE
        WHEN u.features IS NULL AND i.features IS NULL THEN 'cold_both'
        WHEN u.features IS NULL THEN 'cold_user'
        WHEN i.features IS NULL THEN 'cold_item'
        ELSE 'ok'
    END AS status
FROM (SELECT DISTINCT user_id, item_id FROM holdout_ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
LEFT JOIN user_vectors u USING (user_id)
LEFT JOIN item_vectors i USING (item_id)
