SELECT request_id,
    CASE
        WHEN r.cache_key IS NULL THEN 'bad_request'
        WHEN cache_value IS NULL THEN 'miss'
        WHEN cache_value = '' THEN 'empty'
        ELSE 'hit'
    END AS status,
    r.cache_key, coalesce(list_size, 0) AS list_size
FROM keyed_requests r LEFT JOIN store_lists s ON r.cache_key = s.cache_key
