SELECT asset_type, pos, id, type, available_since, available_to FROM cat_scan
WHERE pos >= CASE asset_type WHEN 'spot' THEN 1 WHEN 'contract' THEN 2 ELSE 0 END
