SELECT user_id, n_nearline, n_offline, n_nearline + n_offline - n_either AS n_shared,
    n_shared / nullif(n_either, 0) AS jaccard
FROM (
    SELECT l.key_user AS user_id,
        count(DISTINCT item_id) FILTER (l.key_tier = 'nearline') AS n_nearline,
        count(DISTINCT item_id) FILTER (l.key_tier = 'offline') AS n_offline,
        count(DISTINCT item_id) AS n_either
    FROM store_lists l LEFT JOIN store_items e ON e.cache_key = l.cache_key AND pos <= 20
    WHERE l.key_tier IS NOT NULL GROUP BY l.key_user
)
