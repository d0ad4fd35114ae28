SELECT fetch_id, page_no, pos, symbol, timestamp, open, high, low, close, volume, turnover, reason FROM k_typed
