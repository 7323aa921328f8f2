SELECT * FROM valid_events QUALIFY event_id = max(event_id) OVER (PARTITION BY user_id)
