SELECT attempt_id, url, data_type, http_status, outcome FROM fetch_classified
