WITH RECURSIVE $records, inputs AS (FROM records), $models,
chosen AS (FROM models WHERE model_name = 'wine_model' AND age <= 2),
$scores,
aged AS (SELECT scores.*, age FROM scores JOIN chosen USING (model_path))
SELECT partition_no, record_offset, old.probability AS old_probability,
       new.probability AS new_probability, new.verdict AS new_prediction
FROM records JOIN aged new USING (x) JOIN aged old USING (x)
WHERE new.age = 1 AND old.age = 2 AND new.verdict <> old.verdict
