SELECT ts::DATE AS request_date, tier, item_id, count(*) AS n_impressions, count(DISTINCT user_id) AS n_users,
    avg(pos) AS mean_pos
FROM keyed_requests JOIN store_items USING (cache_key) JOIN movies USING (item_id)
WHERE pos <= 20 GROUP BY ALL
