WITH settings AS (
    SELECT * FROM (VALUES (20), (100)) lengths(k), (VALUES (60), (70), (80)) thresholds(threshold_pct)
), shown AS (
    SELECT k, threshold_pct, event_id, item_id AS next_id,
        avg(sim * rating) + log2(greatest(count_if(rating >= 3), 1)) - log2(greatest(count_if(rating < 3), 1)) AS score
    FROM event_evidence JOIN settings ON neighbor_rank <= k AND evidence_rank <= k AND sim > threshold_pct / 100
    WHERE NOT already_rated GROUP BY k, threshold_pct, event_id, item_id
    QUALIFY row_number() OVER (PARTITION BY k, threshold_pct, event_id ORDER BY round(score, 6) DESC, item_id) <= 20
)
SELECT k, threshold_pct, (SELECT count(*) FROM trials) AS n_trials, count(event_id) AS n_hits
FROM settings LEFT JOIN (FROM shown JOIN trials USING (event_id, next_id)) USING (k, threshold_pct)
GROUP BY k, threshold_pct
