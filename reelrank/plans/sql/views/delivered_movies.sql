SELECT try_cast(fields[1] AS BIGINT) AS item_id, fields[2] AS title, fields[3] AS genres
FROM csv_records WHERE feed = 'movies'
QUALIFY line_id = max(line_id) OVER (PARTITION BY item_id)
