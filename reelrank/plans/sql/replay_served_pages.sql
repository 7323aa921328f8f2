WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS turn FROM valid_events
), offered AS (
    SELECT e.event_id, e.ts, e.user_id, e.turn, n.neighbor_id AS item_id
    FROM events e JOIN index_edges n USING (item_id)
    WHERE NOT EXISTS (
        SELECT 1 FROM events h WHERE h.user_id = e.user_id AND h.item_id = n.neighbor_id AND h.turn <= e.turn
    )
), lists AS (
    SELECT c.event_id, c.ts, c.user_id, c.turn, c.item_id,
        avg(sim * rating) + log2(greatest(count_if(rating >= 3), 1)) - log2(greatest(count_if(rating < 3), 1)) AS score,
        row_number() OVER (PARTITION BY c.event_id ORDER BY round(score, 6) DESC, c.item_id)::INT AS pos,
        count(*) OVER (PARTITION BY c.event_id) AS list_size
    FROM events h
    JOIN index_edges n USING (item_id)
    JOIN offered c ON c.user_id = h.user_id AND c.item_id = n.neighbor_id AND h.turn <= c.turn
    WHERE sim > 0.7 GROUP BY c.event_id, c.ts, c.user_id, c.turn, c.item_id
), answered AS (
    SELECT request_id, arg_max(event_id, turn) AS event_id
    FROM page_requests r JOIN lists l ON l.user_id = r.user_id AND l.ts <= r.ts AND l.pos = 1
    WHERE tier IN ('nearline', 'online') GROUP BY request_id
)
SELECT request_id, pos, item_id, score, event_id, list_size
FROM answered JOIN lists USING (event_id) JOIN movies USING (item_id) WHERE pos <= 20
