SELECT request_id, reason IS NULL AS valid, reason FROM req_checks
