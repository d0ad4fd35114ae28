SELECT request_id, asset_type, symbol FROM req_unknown
