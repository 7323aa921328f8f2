SELECT try_cast(fields[1] AS BIGINT) AS item_id, fields[2] AS imdb_id, try_cast(fields[3] AS BIGINT) AS tmdb_id
FROM csv_records WHERE feed = 'links' AND regexp_full_match(concat(fields[2], ',', fields[3]), '\d{0,18},\d{0,18}')
QUALIFY line_id = max(line_id) OVER (PARTITION BY item_id)
