WITH relevant AS (
    SELECT DISTINCT user_id, item_id
    FROM valid_holdout ANTI JOIN ratings USING (user_id, item_id) SEMI JOIN user_vectors USING (user_id)
    WHERE rating >= 3
), shown AS (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id) AS rank
    FROM predictions ANTI JOIN ratings USING (user_id, item_id) QUALIFY rank <= 20
)
SELECT user_id, n_relevant, n_hits, n_hits / 20 AS precision_at_20, n_hits / n_relevant AS recall_at_20,
    gain / list_sum(list_transform(range(least(20, n_relevant)), lambda r: 1 / log2(r + 2))) AS ndcg_at_20
FROM (
    SELECT user_id, count(*) AS n_relevant, count(rank) AS n_hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM relevant LEFT JOIN shown USING (user_id, item_id) GROUP BY user_id
)
