WITH pairs AS (
    SELECT parts[1]::BIGINT AS item_id, parts[2]::BIGINT AS neighbor_id, max(parts[3]::DOUBLE) AS sim
    FROM trimmed_lines WHERE feed = 'similarity' AND regexp_full_match(line, '\d{1,18},\d{1,18},-?\d+(\.\d+)?')
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY sim DESC, neighbor_id)::INT AS rank,
    neighbor_id, sim, count(*) OVER (PARTITION BY item_id) AS list_size
FROM pairs
