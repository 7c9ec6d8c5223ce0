WITH RECURSIVE inputs AS (SELECT *, $features AS x FROM scored_wines), $latest_scores
SELECT batch_id, $measures, is_red, good_quality_prediction AS old_prediction,
       verdict AS new_prediction, old_prediction <> verdict AS changed
FROM inputs LEFT JOIN scores USING (x)
