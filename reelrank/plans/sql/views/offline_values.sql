SELECT user_id, user_id || '_offline' AS cache_key, string_agg(item_id, '|' ORDER BY rank) AS cache_value
FROM ranked_predictions WHERE rank <= 100 GROUP BY user_id
