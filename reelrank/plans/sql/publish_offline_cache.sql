SELECT cache_key, coalesce(written.cache_value, stored.cache_value) AS cache_value,
    CASE WHEN written.cache_value IS NULL THEN 'kept' WHEN stored.cache_value IS NULL THEN 'inserted'
        ELSE 'replaced' END AS outcome
FROM cache_entries AS stored FULL JOIN offline_values AS written USING (cache_key)
