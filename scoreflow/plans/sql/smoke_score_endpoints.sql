WITH RECURSIVE $samples, inputs AS (FROM samples),
chosen AS (FROM model_versions SEMI JOIN serving_endpoints USING (model_name, model_version)),
$scores
SELECT endpoint_name, model_path IS NOT NULL AS servable, count(probability) AS scored_rows,
       count(*) FILTER (probability > 0.5) AS yes_rows, avg(probability) AS mean_probability
FROM serving_endpoints
LEFT JOIN chosen USING (model_name, model_version)
LEFT JOIN (FROM samples JOIN scores USING (x)) USING (model_path)
GROUP BY ALL
