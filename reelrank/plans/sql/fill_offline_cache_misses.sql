SELECT user_id, n_misses, cache_value
FROM (
    SELECT user_id, count(*) AS n_misses
    FROM keyed_requests LEFT JOIN cache_entries USING (cache_key)
    WHERE tier = 'offline' AND user_id IS NOT NULL AND coalesce(cache_value, '') = ''
    GROUP BY user_id
)
LEFT JOIN offline_values USING (user_id)
