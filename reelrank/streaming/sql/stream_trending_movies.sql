SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY n_likers DESC, item_id)::INT AS rank,
    item_id, n_likers, n_events
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTES, ts) - back * INTERVAL 15 MINUTES AS window_start, item_id,
        count(DISTINCT user_id) FILTER (rating >= 3) AS n_likers, count(*) AS n_events
    FROM valid_events, range(4) quarters(back) GROUP BY ALL
)
WHERE n_likers > 0 QUALIFY rank <= 10
