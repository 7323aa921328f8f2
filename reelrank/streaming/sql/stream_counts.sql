SELECT time_bucket(INTERVAL 5 SECONDS, ts) AS window_start, count(*) AS n_lines, count(rating) AS n_events,
    count(DISTINCT user_id) FILTER (kind = 'rating') AS n_users
FROM typed_wire_lines GROUP BY window_start
