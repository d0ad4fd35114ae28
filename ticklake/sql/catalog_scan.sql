SELECT asset_type, pos, id, type, available_since, available_to FROM cat_scan
