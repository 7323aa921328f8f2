SELECT *,
    if(regexp_full_match(split_part(piece, ',', 1), '\d{1,18}'), split_part(piece, ',', 1), NULL)::BIGINT AS item_id,
    CASE
        WHEN regexp_full_match(piece, '\d{1,18},-?\d+(\.\d+)?([eE][-+]?\d+)?')
            AND isfinite(try_cast(split_part(piece, ',', 2) AS DOUBLE))
        THEN try_cast(split_part(piece, ',', 2) AS DOUBLE)
    END AS score
FROM (
    SELECT cache_key, key_tier, key_user, list_size, unnest(pieces) AS piece, generate_subscripts(pieces, 1)::INT AS pos
    FROM store_lists
)
