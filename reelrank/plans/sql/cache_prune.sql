WITH kept AS (
    SELECT cache_key, pos, piece
    FROM store_items e SEMI JOIN movies USING (item_id)
    ANTI JOIN seen_pairs s ON s.user_id = key_user AND s.item_id = e.item_id
    QUALIFY pos = min(pos) OVER (PARTITION BY cache_key, e.item_id)
)
SELECT cache_key, string_agg(piece, '|' ORDER BY pos) AS cache_value,
    count(pos) AS n_kept, list_size - count(pos) AS n_removed
FROM store_lists LEFT JOIN kept USING (cache_key)
WHERE key_tier IS NOT NULL GROUP BY cache_key, list_size
