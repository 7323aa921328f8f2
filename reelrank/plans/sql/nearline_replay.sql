SELECT event_id, rank, user_id, item_id, score FROM event_scores WHERE rank <= 20
