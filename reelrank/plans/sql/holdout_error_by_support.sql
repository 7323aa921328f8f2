SELECT coalesce(u.band, 0) AS user_band, coalesce(i.band, 0) AS item_band, count(*) AS n_rows, count(score) AS n_scored,
    sqrt(avg((score - rating) ** 2)) AS rmse, avg(abs(score - rating)) AS mae
FROM valid_holdout
LEFT JOIN (SELECT user_id, floor(log10(count(*)) + 1)::INT AS band FROM valid_ratings GROUP BY 1) u USING (user_id)
LEFT JOIN (SELECT item_id, floor(log10(count(*)) + 1)::INT AS band FROM valid_ratings GROUP BY 1) i USING (item_id)
LEFT JOIN predictions USING (user_id, item_id)
GROUP BY ALL
