WITH $models, $runs,
best AS (
    FROM runs WHERE test_auc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY test_auc DESC, start_time DESC, run_id) = 1
)
SELECT model_name, number AS model_version, run_id, model_path, false AS is_new FROM models
UNION ALL
SELECT 'wine_model', ((SELECT number FROM latest) + row_number() OVER (ORDER BY experiment_id))::INTEGER,
       run_id, 'runs/' || run_id || '/model', true
FROM best
