WITH checked AS (
    SELECT try_cast(parts[1] AS BIGINT) AS item_id, try_cast(parts[2] AS BIGINT) AS user_id,
        try_cast(parts[3] AS DOUBLE) AS rating,
        regexp_full_match(line, '\d{1,18},\d{1,18},\d+(\.\d+)?') AND rating BETWEEN 0.5 AND 5 AS is_valid
    FROM trimmed_lines WHERE feed = 'holdout'
)
SELECT count(*) FILTER (NOT is_valid) AS n_rejected,
    count(score) FILTER (is_valid) AS n_scored,
    count(*) FILTER (is_valid AND score IS NULL) AS n_cold,
    sqrt(avg((score - rating) ** 2) FILTER (is_valid)) AS rmse
FROM checked LEFT JOIN predictions USING (user_id, item_id)
