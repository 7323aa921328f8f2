SELECT * FROM holdout_ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
