WITH $calls
SELECT call_id, row_pos, $measures_from_x, x[12] AS is_red,
       CASE WHEN NOT list_has_all(names, $json_names) THEN 'missing_column'
            WHEN list_count(x) < 12 THEN 'bad_value' ELSE 'ok' END AS verdict
FROM (SELECT *, list_transform(texts, lambda t: $number_of_t) AS x FROM call_rows)
