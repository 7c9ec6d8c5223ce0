WITH RECURSIVE $samples, inputs AS (FROM samples), $models, $runs,
chosen AS (
    FROM models JOIN runs USING (run_id)
    WHERE test_auc IS NOT NULL
    ORDER BY test_auc DESC, start_time DESC, run_id, model_path LIMIT 1
),
$scores
SELECT sample_id, (SELECT run_id FROM chosen) AS run_id, (SELECT test_auc FROM chosen) AS test_auc,
       coalesce((SELECT number FROM latest), 0) + 1 AS model_version,
       'Small' AS workload_size, 'CPU_SMALL' AS workload_type, true AS scale_to_zero,
       probability, probability > 0.5 AS prediction
FROM samples LEFT JOIN scores USING (x)
WHERE EXISTS (FROM chosen)
