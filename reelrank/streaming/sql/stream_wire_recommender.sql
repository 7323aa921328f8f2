WITH events AS (
    SELECT line_id, try_cast(tokens[1] AS BIGINT) AS user_id, try_cast(tokens[2] AS BIGINT) AS item_id,
        try_cast(tokens[3] AS DOUBLE) AS rating, try_cast(tokens[4] AS BIGINT) AS sent_ms
    FROM (SELECT *, string_split(rtrim(raw_line, ' '), ' ') AS tokens FROM wire_lines)
    WHERE regexp_full_match(raw_line, '\d{1,18} \d{1,18} -?\d+(\.\d+)?( \d{1,18})? *')
), offered AS (
    SELECT e.line_id, e.sent_ms, e.user_id, n.neighbor_id AS item_id
    FROM events e JOIN index_edges n USING (item_id)
    WHERE NOT EXISTS (
        SELECT 1 FROM events h WHERE h.user_id = e.user_id AND h.item_id = n.neighbor_id AND h.line_id <= e.line_id
    )
), scored AS (
    SELECT c.*,
        avg(sim * rating) + log2(greatest(count_if(rating >= 3), 1)) - log2(greatest(count_if(rating < 3), 1)) AS score
    FROM events h
    JOIN index_edges n USING (item_id)
    JOIN offered c ON c.user_id = h.user_id AND c.item_id = n.neighbor_id AND h.line_id <= c.line_id
    WHERE sim > 0.7 GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY line_id ORDER BY round(score, 6) DESC, item_id)::INT AS rank,
    item_id, score, line_id, sent_ms
FROM scored QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)
