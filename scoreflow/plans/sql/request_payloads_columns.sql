WITH $requests
SELECT request_id, sample_ids,
       '{"inputs":{' || array_to_string(list_transform($json_names, lambda name, place:
           '"' || name || '":[' || array_to_string(list_transform(cells, lambda line: line[place]), ',') || ']'
       ), ',') || '}}' AS payload
FROM requests
