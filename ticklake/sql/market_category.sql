SELECT asset_type, pos, id,
       CASE WHEN asset_type = 'spot' THEN 'spot'
            WHEN asset_type = 'contract' AND (suffix(id, 'USDT') OR suffix(id, 'USDC')) THEN 'linear'
            WHEN asset_type = 'contract' AND suffix(id, 'USD') THEN 'inverse' END AS category
FROM cat_entries
