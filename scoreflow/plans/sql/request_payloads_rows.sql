WITH $requests
SELECT request_id, sample_ids, '{"inputs":[' || lines || ']}' AS payload FROM requests
