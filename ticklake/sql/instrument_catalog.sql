SELECT asset_type, id, type, start_date, end_date, base, quote FROM instruments
