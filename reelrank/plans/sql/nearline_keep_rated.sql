SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id)::INT AS rank,
    item_id, score
FROM (
    SELECT user_id, item_id,
        avg(sim * rating) + log2(greatest(count_if(rating >= 3), 1)) - log2(greatest(count_if(rating < 3), 1)) AS score
    FROM event_evidence SEMI JOIN last_events USING (event_id) WHERE sim > 0.7 GROUP BY ALL
)
QUALIFY rank <= 20
