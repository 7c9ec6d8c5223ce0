WITH RECURSIVE $calls,
inputs AS (SELECT *, list_transform(texts, lambda t: $number_of_t) AS x FROM call_rows WHERE answered),
$latest_scores
SELECT endpoint_name, count(*) AS compared_rows,
       count(*) FILTER (said_yes AND verdict = 'yes') AS both_yes,
       count(*) FILTER (NOT said_yes AND verdict = 'no') AS both_no,
       count(*) FILTER (said_yes AND verdict = 'no') AS only_endpoint_yes,
       count(*) FILTER (NOT said_yes AND verdict = 'yes') AS only_model_yes,
       (both_yes + both_no) / compared_rows AS agreement
FROM inputs JOIN scores USING (x)
GROUP BY endpoint_name
