-- One row per user and step holds the list after that many of their events.
WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_id) AS step FROM valid_events
), states AS (
    SELECT DISTINCT user_id, 0::BIGINT AS step, []::STRUCT(id BIGINT, score DOUBLE)[] AS entries, 0::BIGINT AS n_updates
    FROM steps
    UNION ALL (
        WITH due AS (
            SELECT e.*, s.entries, s.n_updates
            FROM states s JOIN steps e ON e.user_id = s.user_id AND e.step = s.step + 1
        ), history AS (
            SELECT user_id, item_id, unnest(list_append(entries, {'id': item_id, 'score': rating}), recursive := true)
            FROM due
        ), scored AS (
            SELECT user_id, n.neighbor_id AS id,
                avg(n.sim * h.score) + log2(greatest(count_if(h.score >= 3), 1))
                    - log2(greatest(count_if(h.score < 3), 1)) AS score
            FROM history h
            JOIN index_edges n ON n.item_id = h.id AND n.sim > 0.7
            SEMI JOIN index_edges c ON c.item_id = h.item_id AND c.neighbor_id = n.neighbor_id
            GROUP BY user_id, n.neighbor_id
        )
        SELECT user_id, step, coalesce(result, entries), n_updates + (result IS NOT NULL)::INT
        FROM due
        LEFT JOIN (SELECT user_id, list({'id': id, 'score': score}) AS result FROM scored GROUP BY 1) USING (user_id)
    )
)
SELECT user_id, entry.id AS item_id, entry.score, n_updates
FROM (SELECT *, unnest(entries) AS entry FROM (FROM states QUALIFY step = max(step) OVER (PARTITION BY user_id)))
