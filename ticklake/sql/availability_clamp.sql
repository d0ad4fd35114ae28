SELECT asset_type, pos, id, start_date, end_date, start_date > end_date AS inverted FROM cat_entries
