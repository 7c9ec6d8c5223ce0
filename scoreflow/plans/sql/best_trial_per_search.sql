WITH $runs,
searches AS (
    SELECT parent_run_id, count(*) AS trials, count(test_auc) AS measured_trials
    FROM runs WHERE parent_run_id IS NOT NULL GROUP BY parent_run_id
),
best AS (
    FROM runs WHERE test_auc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_run_id ORDER BY test_auc DESC, start_time DESC, run_id) = 1
)
SELECT searches.parent_run_id AS search_run_id, parent.run_name AS search_name, trials, measured_trials,
       best.run_id AS best_run_id, -best.test_auc AS loss, best.n_estimators, best.max_depth, best.learning_rate
FROM searches
LEFT JOIN best USING (parent_run_id)
LEFT JOIN runs parent ON parent.run_id = searches.parent_run_id
