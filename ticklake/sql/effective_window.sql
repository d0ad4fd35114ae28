SELECT request_id, asset_type, data_type, symbol, window_start, window_end FROM req_effective
