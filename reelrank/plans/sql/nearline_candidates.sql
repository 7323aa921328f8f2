SELECT *
FROM (
    SELECT user_id, neighbor_id AS item_id, event_id, sim, rank AS neighbor_rank
    FROM last_events JOIN index_edges USING (item_id)
)
ANTI JOIN valid_events USING (user_id, item_id)
ANTI JOIN ratings USING (user_id, item_id)
