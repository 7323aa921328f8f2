SELECT event_id, user_id, item_id,
    avg(sim * rating) + log2(greatest(count_if(rating >= 3), 1)) - log2(greatest(count_if(rating < 3), 1)) AS score,
    row_number() OVER (PARTITION BY event_id ORDER BY round(score, 6) DESC, item_id)::INT AS rank
FROM event_evidence WHERE sim > 0.7 AND NOT already_rated GROUP BY event_id, user_id, item_id
