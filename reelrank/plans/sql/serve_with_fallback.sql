WITH visitors AS (
    SELECT DISTINCT user_id FROM page_requests WHERE user_id IS NOT NULL
), popular AS (
    SELECT item_id, row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, item_id) AS pos
    FROM valid_ratings WHERE rating >= 3 GROUP BY item_id QUALIFY pos <= 100
), chain AS (
    SELECT user_id, 'nearline' AS origin, pos, item_id FROM visitors JOIN store_items ON cache_key = user_id::VARCHAR
    UNION ALL
    SELECT user_id, 'offline', pos, item_id FROM visitors JOIN store_items ON cache_key = user_id || '_offline'
    UNION ALL
    SELECT user_id, 'popular', pos, item_id FROM visitors, popular
), firsts AS (
    SELECT * FROM chain SEMI JOIN movies USING (item_id) ANTI JOIN ratings USING (user_id, item_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY origin, pos) = 1
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY origin, pos)::INT AS rank, item_id, origin
FROM firsts QUALIFY rank <= 20
