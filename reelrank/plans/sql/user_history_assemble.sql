SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY origin DESC, place) AS pos, item_id, rating, origin
FROM (
    SELECT user_id, event_id AS place, item_id, rating, 'event' AS origin FROM valid_events
    UNION ALL
    SELECT user_id, pos, item_id, score, 'stored'
    FROM (SELECT DISTINCT user_id FROM valid_events) JOIN store_items ON cache_key = user_id::VARCHAR
    WHERE score IS NOT NULL
)
