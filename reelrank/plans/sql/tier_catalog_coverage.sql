WITH tiers(tier) AS (VALUES ('nearline'), ('offline')), counts AS (
    SELECT tier, count(DISTINCT cache_key) AS x, row_number() OVER (PARTITION BY tier ORDER BY x) AS i,
        count(*) OVER (PARTITION BY tier) AS n
    FROM tiers CROSS JOIN movies m LEFT JOIN store_items e ON key_tier = tier AND e.item_id = m.item_id AND pos <= 20
    GROUP BY tier, m.item_id
)
SELECT tier, (SELECT count(*) FROM store_lists WHERE key_tier = tier) AS n_lists,
    count(*) FILTER (x > 0) AS n_covered,
    n_covered / max(n) AS coverage,
    sum((2 * i - n - 1) * x) / nullif(sum(n * x), 0) AS gini
FROM tiers LEFT JOIN counts USING (tier) GROUP BY tier
