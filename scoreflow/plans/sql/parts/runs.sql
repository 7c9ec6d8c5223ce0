runs AS (
    SELECT *, if(isfinite(metrics['test_auc']), metrics['test_auc'], NULL) AS test_auc,
           params['n_estimators'] AS n_estimators, params['max_depth'] AS max_depth,
           params['learning_rate'] AS learning_rate
    FROM experiment_runs
)
