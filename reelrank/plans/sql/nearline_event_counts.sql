SELECT event_id, user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY event_id) AS history_length,
    (SELECT count(*) FROM event_candidates c WHERE c.event_id = e.event_id) AS n_neighbors,
    (SELECT count(*) FROM event_candidates c WHERE c.event_id = e.event_id AND NOT already_rated) AS n_candidates,
    (SELECT count(*) FROM event_scores s WHERE s.event_id = e.event_id) AS n_scored
FROM valid_events e
