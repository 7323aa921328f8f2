SELECT coalesce(span, 'all') AS time_span, count(*) AS n_ratings, count(score) AS n_scored,
    avg((score - rating) ** 2) AS mse, avg(score - rating) AS mean_error
FROM (
    SELECT *,
        if(epoch_s > 0 AND epoch_s < 4102444800, year(make_timestamp(epoch_s * 1000000))::VARCHAR, 'unknown') AS span
    FROM valid_ratings
)
LEFT JOIN predictions USING (user_id, item_id)
GROUP BY ROLLUP (span)
