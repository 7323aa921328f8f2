WITH written AS (
    SELECT user_id::VARCHAR AS cache_key,
        string_agg(item_id || ',' || round(score, 6)::DECIMAL(38, 6), '|' ORDER BY rank) AS cache_value
    FROM event_scores SEMI JOIN last_events USING (event_id) GROUP BY user_id
)
SELECT cache_key, coalesce(written.cache_value, stored.cache_value) AS cache_value,
    CASE WHEN written.cache_value IS NULL THEN 'kept' WHEN stored.cache_value IS NULL THEN 'inserted'
        ELSE 'replaced' END AS outcome
FROM cache_entries AS stored FULL JOIN written USING (cache_key)
