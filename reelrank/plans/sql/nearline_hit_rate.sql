SELECT ts::DATE AS event_date, count(*) AS n_trials, count(rank) AS n_hits, avg(coalesce(1 / rank, 0)) AS mrr
FROM trials t LEFT JOIN event_scores s ON s.event_id = t.event_id AND s.item_id = next_id AND rank <= 20
GROUP BY event_date
