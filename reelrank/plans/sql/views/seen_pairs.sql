SELECT user_id, item_id FROM ratings UNION SELECT user_id, item_id FROM rating_events
