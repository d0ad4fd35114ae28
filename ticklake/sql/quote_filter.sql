SELECT asset_type, pos, id, base, quote FROM cat_entries
WHERE (asset_type = 'spot' AND quote = 'USDT') OR (asset_type = 'contract' AND quote = 'USD')
