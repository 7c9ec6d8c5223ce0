WITH $runs
SELECT experiment_id,
       count(test_auc) FILTER (parent_run_id IS NULL) AS plain_runs,
       count(test_auc) FILTER (parent_run_id IS NOT NULL) AS tuned_runs,
       max(test_auc) FILTER (parent_run_id IS NULL) AS best_plain_auc,
       max(test_auc) FILTER (parent_run_id IS NOT NULL) AS best_tuned_auc,
       best_tuned_auc - best_plain_auc AS gain, gain > 0 AS tuning_helped
FROM runs
GROUP BY experiment_id
