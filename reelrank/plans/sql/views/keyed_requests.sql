SELECT DISTINCT *,
    CASE
        WHEN tier = 'offline' THEN user_id || '_offline'
        WHEN tier IN ('nearline', 'online') THEN user_id::VARCHAR
    END AS cache_key
FROM page_requests
