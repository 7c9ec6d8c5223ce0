WITH RECURSIVE $calls,
inputs AS (SELECT *, list_transform(texts, lambda t: $number_of_t) AS x FROM call_rows WHERE NOT answered),
$latest_scores
SELECT call_id, row_pos, $failure_reason AS reason, verdict AS good_quality_prediction
FROM inputs JOIN calls USING (call_id) LEFT JOIN scores USING (x)
