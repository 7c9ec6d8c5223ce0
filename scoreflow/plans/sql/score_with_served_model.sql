WITH RECURSIVE $records, inputs AS (FROM records),
chosen AS (
    FROM model_versions JOIN serving_endpoints USING (model_name, model_version)
    WHERE endpoint_name = 'wine_model_endpoint'
),
$scores
SELECT partition_no, record_offset, (SELECT model_name FROM chosen) AS model_name,
       (SELECT model_version::INTEGER FROM chosen) AS model_version,
       probability, verdict AS good_quality_prediction
FROM records JOIN scores USING (x)
