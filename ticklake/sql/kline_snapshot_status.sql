SELECT fetch_id, asset_type, symbol, freq, unit_month, fetched_at, n_pages, status, n_bars, chosen FROM k_status
