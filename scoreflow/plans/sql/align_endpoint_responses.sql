WITH $calls
SELECT call_id, row_pos, $measures_from_x, if(red_is_number, try_cast(x[12] AS DOUBLE), NULL) AS is_red,
       if(said_yes, 'yes', 'no') AS good_quality_prediction
FROM (SELECT *, texts AS x FROM call_rows WHERE answered)
