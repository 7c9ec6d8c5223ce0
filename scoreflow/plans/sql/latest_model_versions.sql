WITH $models,
names AS (SELECT model_name FROM models UNION SELECT 'unregistered_model')
SELECT model_name, number AS latest_version,
       (SELECT count(*) FROM models WHERE models.model_name = names.model_name) AS versions,
       model_path, run_id
FROM names LEFT JOIN (FROM models WHERE age = 1) USING (model_name)
