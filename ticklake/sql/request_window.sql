SELECT request_id, window_start, window_end, _parsed AND coalesce(window_start <= window_end, false) AS valid FROM req_win
