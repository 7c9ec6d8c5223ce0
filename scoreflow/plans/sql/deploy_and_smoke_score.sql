WITH RECURSIVE $samples, inputs AS (FROM samples), $latest_scores
SELECT sample_id, (SELECT number FROM latest) AS model_version, probability > 0.5 AS prediction
FROM samples LEFT JOIN scores USING (x)
