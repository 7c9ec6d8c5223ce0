WITH RECURSIVE $samples, inputs AS (FROM samples), $latest_scores
SELECT batch_id, $measures, is_red, good_quality_prediction FROM scored_wines
UNION ALL
SELECT (SELECT coalesce(max(batch_id) + 1, 0) FROM scored_wines), $measures, is_red, verdict
FROM samples JOIN scores USING (x)
