SELECT path, asset_type, data_type, symbol, freq, period_start, length, modified_at FROM lake_inv
