SELECT user_id, rank, item_id, score, event_id
FROM event_scores QUALIFY event_id = max(event_id) OVER (PARTITION BY user_id)
