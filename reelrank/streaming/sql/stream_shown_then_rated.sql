SELECT event_id, request_id, tier, pos, rating >= 3 AS liked
FROM keyed_requests r
JOIN store_items s USING (cache_key)
JOIN valid_events e ON e.user_id = r.user_id AND e.item_id = s.item_id
    AND e.ts BETWEEN r.ts AND r.ts + INTERVAL 30 MINUTES
WHERE pos <= 20
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY r.ts DESC, request_id DESC, pos) = 1
