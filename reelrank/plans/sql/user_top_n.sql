SELECT user_id, rank, item_id, score FROM ranked_predictions WHERE rank <= 20
