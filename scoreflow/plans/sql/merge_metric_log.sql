WITH stored AS (
    SELECT run_id, unnest(map_keys(metrics)) AS metric_name, unnest(map_values(metrics)) AS metric_value
    FROM experiment_runs
),
reported AS (
    FROM metric_log SEMI JOIN experiment_runs USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY run_id, metric_name ORDER BY logged_at DESC, entry_id DESC) = 1
)
SELECT run_id, metric_name, coalesce(reported.metric_value, stored.metric_value) AS metric_value,
       CASE WHEN reported.run_id IS NULL THEN 'kept'
            WHEN stored.run_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM stored FULL JOIN reported USING (run_id, metric_name)
