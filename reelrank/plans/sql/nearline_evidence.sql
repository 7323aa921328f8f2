SELECT user_id, item_id,
    count(*) FILTER (rating >= 3) AS likes,
    count(*) FILTER (rating < 3) AS dislikes,
    avg(sim * rating) AS mean_weighted,
    first(rated_id ORDER BY round(sim * rating, 6) DESC, rated_id) AS because_item_id,
    already_rated
FROM event_evidence SEMI JOIN last_events USING (event_id)
WHERE sim > 0.7 GROUP BY user_id, item_id, already_rated
