SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id)::INT AS rank FROM predictions
