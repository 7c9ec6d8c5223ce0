CASE WHEN request_rows IS NULL THEN 'bad_request'
     WHEN status_code IS NULL THEN 'no_response'
     WHEN status_code <> 200 THEN 'error_status'
     WHEN request_rows <> response_rows THEN 'length_mismatch' ELSE 'bad_response' END
