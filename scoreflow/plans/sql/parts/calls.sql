bodies AS (
    SELECT *, list_transform([request_body, response_body], lambda t:
        $object_of_t) AS objects
    FROM (SELECT DISTINCT * FROM endpoint_calls)
),
calls AS (
    SELECT call_id, endpoint_name, status_code,
           json_extract_string(objects[1], '$.columns[*]') AS names,
           json_extract(objects[1], '$.data[*]') AS data,
           json_extract(objects[2], '$.predictions[*]') AS predictions,
           CASE WHEN json_type(objects[1], 'columns') = 'ARRAY' AND json_type(objects[1], 'data') = 'ARRAY'
                 AND list_has_all(['VARCHAR'], json_type(objects[1], '$.columns[*]'))
                 AND list_has_all(['ARRAY'], json_type(objects[1], '$.data[*]'))
                THEN len(data)::INTEGER END AS request_rows,
           CASE WHEN json_type(objects[2], 'predictions') = 'ARRAY'
                THEN len(predictions)::INTEGER END AS response_rows,
           coalesce(status_code = 200 AND request_rows = response_rows AND NOT list_has_any(
               ['VARCHAR', 'ARRAY', 'OBJECT'], json_type(objects[2], '$.predictions[*]')), false) AS answered
    FROM bodies
),
call_rows AS (
    SELECT *, list_transform($json_names, lambda name: cells[list_position(names, name)]) AS texts,
           kinds[list_position(names, 'is_red')] IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS red_is_number,
           coalesce(answer = 'true' OR try_cast(answer AS DOUBLE) <> 0, false) AS said_yes
    FROM (
        SELECT call_id, endpoint_name, answered, names, (place - 1)::INTEGER AS row_pos,
               json_extract_string(data[place], '$[*]') AS cells, json_type(data[place], '$[*]') AS kinds,
               predictions[place]::VARCHAR AS answer
        FROM (SELECT *, generate_subscripts(data, 1) AS place FROM calls WHERE request_rows IS NOT NULL)
    )
)
