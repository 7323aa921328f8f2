SELECT line_id, ts,
    CASE
        WHEN regexp_full_match(raw_line, '\d{1,18} \d{1,18} -?\d+(\.\d+)? *') THEN 'rating'
        WHEN len(tokens) = 2 AND raw_line[1] = 'Q'
            THEN if(regexp_full_match(tokens[2], '\d{1,18}'), 'refresh', 'bad_number')
        WHEN len(tokens) = 3 THEN 'bad_number'
        ELSE 'token_count'
    END AS kind,
    (CASE kind WHEN 'rating' THEN tokens[1] WHEN 'refresh' THEN tokens[2] END)::BIGINT AS user_id,
    if(kind = 'rating', tokens[2], NULL)::BIGINT AS item_id,
    if(kind = 'rating', tokens[3], NULL)::DOUBLE AS rating
FROM (SELECT *, string_split(rtrim(raw_line, ' '), ' ') AS tokens FROM wire_lines)
