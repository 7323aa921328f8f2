SELECT user_id, n_requests, last_line_id, user_id || '_offline' AS cache_key, cache_value
FROM (
    SELECT user_id, count(*) AS n_requests, max(line_id) AS last_line_id
    FROM typed_wire_lines WHERE kind = 'refresh' GROUP BY user_id
)
LEFT JOIN offline_values USING (user_id)
