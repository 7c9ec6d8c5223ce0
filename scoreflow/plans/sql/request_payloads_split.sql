WITH $requests
SELECT request_id, sample_ids,
       '{"index":' || to_json(range(len(cells))) || ',"columns":' || to_json($json_names)
       || ',"data":[' || lines || ']}' AS payload
FROM requests
