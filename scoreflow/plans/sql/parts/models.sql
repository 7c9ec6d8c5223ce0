models AS (
    SELECT *, model_version::INTEGER AS number,
           row_number() OVER (PARTITION BY model_name ORDER BY model_version::INTEGER DESC) AS age
    FROM model_versions
),
latest AS (SELECT * FROM models WHERE model_name = 'wine_model' AND age = 1)
