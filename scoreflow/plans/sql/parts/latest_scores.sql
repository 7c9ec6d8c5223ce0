$models,
chosen AS (FROM latest),
$scores
