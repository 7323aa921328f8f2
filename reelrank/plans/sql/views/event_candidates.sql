SELECT e.event_id, e.user_id, n.neighbor_id AS item_id, n.rank AS neighbor_rank,
    EXISTS (
        SELECT 1 FROM valid_events h
        WHERE h.user_id = e.user_id AND h.item_id = n.neighbor_id AND h.event_id <= e.event_id
    ) AS already_rated
FROM valid_events e JOIN index_edges n USING (item_id)
