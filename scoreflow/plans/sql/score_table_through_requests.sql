WITH RECURSIVE $samples, inputs AS (FROM samples), $latest_scores
SELECT sample_id, verdict AS good_quality_prediction
FROM samples JOIN scores USING (x)
