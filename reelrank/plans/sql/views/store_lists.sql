SELECT *, if(cache_value = '', [], string_split(cache_value, '|')) AS pieces, len(pieces) AS list_size,
    CASE
        WHEN regexp_full_match(cache_key, '[1-9]\d{0,17}') THEN 'nearline'
        WHEN regexp_full_match(cache_key, '[1-9]\d{0,17}_offline') THEN 'offline'
    END AS key_tier,
    try_cast(split_part(cache_key, '_', 1) AS BIGINT) AS key_user
FROM cache_entries
