WITH $runs
SELECT experiment_id,
       row_number() OVER (
           PARTITION BY experiment_id ORDER BY test_auc DESC NULLS LAST, start_time DESC, run_id
       )::INTEGER AS run_rank,
       run_id, start_time, test_auc, n_estimators, max_depth, learning_rate
FROM runs
QUALIFY run_rank <= 10
