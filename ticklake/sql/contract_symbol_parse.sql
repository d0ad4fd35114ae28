SELECT asset_type, pos, id, type,
       CASE WHEN type = 'future' OR _suffix IS NULL THEN NULL ELSE left(id, length(id) - length(_suffix)) END AS base,
       CASE WHEN _suffix = 'PERP' THEN 'USDC' ELSE _suffix END AS quote
FROM cat_parsed WHERE type IS DISTINCT FROM 'spot'
