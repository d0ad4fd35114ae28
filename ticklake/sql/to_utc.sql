SELECT request_id, start_utc, end_utc FROM req_times
