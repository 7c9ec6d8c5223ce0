$records,
inputs AS (FROM records),
$latest_scores,
scored_records AS (FROM records LEFT JOIN scores USING (x))
