SELECT asset_type, pos, since_utc, to_utc FROM cat_times
