WITH RECURSIVE $samples, inputs AS (FROM samples), $models, $runs,
chosen AS (
    FROM models JOIN runs USING (run_id)
    WHERE model_name = 'wine_model' AND test_auc IS NOT NULL
    ORDER BY test_auc DESC, start_time DESC, number DESC LIMIT 1
),
$scores
SELECT sample_id, $measures_from_x, x[12] AS is_red, probability > 0.5 AS prediction,
       (SELECT number FROM chosen) AS model_version
FROM samples JOIN scores USING (x)
