WITH $calls
SELECT call_id, endpoint_name, status_code, request_rows, response_rows, $failure_reason AS reason
FROM calls
WHERE NOT answered
