SELECT event_id, ts, lead(item_id) OVER (PARTITION BY user_id ORDER BY event_id) AS next_id
FROM valid_events QUALIFY next_id IS NOT NULL
