SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 6) DESC, user_id)::INT AS rank,
    user_id, score
FROM predictions ANTI JOIN ratings USING (user_id, item_id)
QUALIFY rank <= 20
