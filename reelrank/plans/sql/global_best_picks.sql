WITH picks AS (SELECT user_id, item_id, score FROM ranked_predictions WHERE rank = 1)
SELECT 'lowest' AS list_name, row_number() OVER (ORDER BY round(score, 6), user_id)::INT AS rank, *
FROM picks QUALIFY rank <= 100
UNION ALL
SELECT 'highest', row_number() OVER (ORDER BY round(score, 6) DESC, user_id)::INT AS rank, *
FROM picks QUALIFY rank <= 10
