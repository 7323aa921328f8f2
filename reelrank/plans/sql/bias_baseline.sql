-- Odd steps hold the movies' offsets and even steps the users'.
WITH RECURSIVE links AS (
    SELECT 1 AS parity, user_id AS from_id, item_id AS to_id, rating FROM valid_ratings
    UNION ALL
    SELECT 0, item_id, user_id, rating FROM valid_ratings
), offsets AS (
    SELECT DISTINCT 0 AS step, user_id AS entity_id, 0::BIGINT AS n_ratings, 0::DOUBLE AS bias FROM valid_ratings
    UNION ALL
    SELECT step + 1, to_id, count(*), sum(rating - (SELECT avg(rating) FROM valid_ratings) - bias) / (count(*) + 10)
    FROM offsets JOIN links ON entity_id = from_id AND parity = (step + 1) % 2
    WHERE step < 20 GROUP BY step, to_id
)
SELECT if(step = 19, 'item', 'user') AS side, entity_id, n_ratings, bias,
    (SELECT avg(rating) FROM valid_ratings) AS global_mean
FROM offsets WHERE step >= 19
