SELECT request_id, asset_type, symbol, freq, month FROM req_months
