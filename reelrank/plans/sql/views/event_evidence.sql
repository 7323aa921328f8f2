SELECT c.*, h.item_id AS rated_id, h.rating, n.sim, n.rank AS evidence_rank
FROM valid_events h
JOIN index_edges n USING (item_id)
JOIN event_candidates c ON c.user_id = h.user_id AND c.item_id = n.neighbor_id AND h.event_id <= c.event_id
