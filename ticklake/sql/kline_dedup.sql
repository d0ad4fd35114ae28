SELECT fetch_id, asset_type, symbol, freq, timestamp, page_no, pos, open, high, low, close, volume, turnover FROM k_kept
