SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id)::INT AS rank,
    item_id, score, title
FROM predictions JOIN movies USING (item_id) ANTI JOIN seen_pairs USING (user_id, item_id)
QUALIFY rank <= 20
