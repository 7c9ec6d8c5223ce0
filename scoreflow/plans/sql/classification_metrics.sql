WITH RECURSIVE $graded, inputs AS (FROM graded),
chosen AS (FROM model_versions WHERE model_name = 'wine_model'),
$scores
SELECT model_version::INTEGER AS model_version,
       count(*) FILTER (probability > 0.5 AND label) AS true_positives,
       count(*) FILTER (probability > 0.5 AND NOT label) AS false_positives,
       count(*) FILTER (probability <= 0.5 AND NOT label) AS true_negatives,
       count(*) FILTER (probability <= 0.5 AND label) AS false_negatives,
       (true_positives + true_negatives) / nullif(count(label), 0) AS accuracy,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_score,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_score,
       2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1_score,
       avg(ln(1 + exp(if(label, -margin, margin)))) AS log_loss
FROM chosen LEFT JOIN (FROM graded JOIN scores USING (x)) USING (model_path)
GROUP BY model_version
