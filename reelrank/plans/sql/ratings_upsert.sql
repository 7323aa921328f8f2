SELECT user_id, item_id, rating, epoch_s,
    CASE WHEN bool_and(delivered) OVER pair THEN 'inserted' WHEN delivered THEN 'updated' ELSE 'kept' END AS outcome
FROM (
    SELECT user_id, item_id, rating, epoch_s, false AS delivered FROM valid_ratings
    UNION ALL
    SELECT user_id, item_id, rating, epoch_s, true FROM rating_lines WHERE status = 'ok'
)
WINDOW pair AS (PARTITION BY user_id, item_id)
QUALIFY row_number() OVER (pair ORDER BY epoch_s DESC NULLS LAST, delivered DESC, rating DESC) = 1
