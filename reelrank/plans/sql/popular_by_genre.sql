WITH liked AS (
    SELECT item_id, count(DISTINCT user_id) FILTER (rating >= 3) AS n_likers, avg(rating) AS mean_rating
    FROM valid_ratings GROUP BY item_id HAVING n_likers > 0
), named AS (
    SELECT DISTINCT * FROM (SELECT item_id, unnest(string_split(genres, '|')) AS piece FROM movies) WHERE piece <> ''
)
SELECT coalesce(piece, '(no genres listed)') AS genre,
    row_number() OVER (PARTITION BY genre ORDER BY n_likers DESC, item_id)::INT AS rank, item_id, n_likers, mean_rating
FROM liked JOIN movies USING (item_id) LEFT JOIN named USING (item_id)
QUALIFY rank <= 20
