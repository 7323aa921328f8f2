SELECT user_id, item_id, rating, ts, event_id, count(*) OVER pair AS n_events
FROM valid_events
WINDOW pair AS (PARTITION BY user_id, item_id)
QUALIFY row_number() OVER (pair ORDER BY ts DESC, event_id DESC) = 1
