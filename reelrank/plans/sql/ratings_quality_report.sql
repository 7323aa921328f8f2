WITH counts AS (
    SELECT count(*) AS total,
        count(*) FILTER (user_id IS NULL OR item_id IS NULL) AS null_id,
        count(*) FILTER (rating IS NULL) AS null_rating,
        count(*) FILTER (rating NOT BETWEEN 0.5 AND 5) AS rating_range,
        count(*) FILTER (rating BETWEEN 0.5 AND 5 AND rating * 2 <> floor(rating * 2)) AS off_step,
        count(*) FILTER (epoch_s IS NULL OR epoch_s <= 0 OR epoch_s >= 4102444800) AS bad_time,
        total - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_row,
        total - null_id - count(DISTINCT user_id || ' ' || item_id) AS repeated_pair
    FROM ratings
)
SELECT check_name, n_rows, n_rows / (SELECT nullif(total, 0) FROM counts) AS share
FROM (UNPIVOT counts ON * INTO NAME check_name VALUE n_rows)
