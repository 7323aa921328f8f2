SELECT DISTINCT * FROM rating_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
