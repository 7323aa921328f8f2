SELECT user_id, rank, item_id, score FROM event_scores SEMI JOIN last_events USING (event_id) WHERE rank <= 20
