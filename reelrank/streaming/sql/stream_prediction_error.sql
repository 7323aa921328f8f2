SELECT date_trunc('hour', ts) AS window_start, count(*) AS n_events, count(*) - count(score) AS n_cold,
    sqrt(avg((score - rating) ** 2)) AS rmse, avg(score - rating) AS mean_error
FROM valid_events LEFT JOIN predictions USING (user_id, item_id)
WHERE rating BETWEEN 0.5 AND 5 GROUP BY window_start
