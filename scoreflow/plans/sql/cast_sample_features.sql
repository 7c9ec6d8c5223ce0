WITH $samples
SELECT sample_id, $measures_from_x, x[12] AS is_red, (12 - list_count(x))::INTEGER AS bad_values
FROM samples
