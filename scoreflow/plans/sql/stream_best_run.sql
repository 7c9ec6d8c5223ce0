WITH newest AS (
    FROM metric_log WHERE metric_name = 'test_auc'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, entry_id DESC) = 1
)
SELECT experiment_id, count(*) OVER (PARTITION BY experiment_id) AS competing_runs,
       run_id AS best_run_id, metric_value AS test_auc
FROM newest JOIN experiment_runs USING (run_id)
WHERE isfinite(metric_value)
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY metric_value DESC, start_time DESC, run_id) = 1
