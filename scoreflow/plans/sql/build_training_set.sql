WITH $graded
SELECT colour, sample_id, $measures_from_x, x[12] AS is_red, label FROM graded
