SELECT asset_type, pos, id,
       CASE WHEN _suffix IS NOT NULL THEN left(id, length(id) - length(_suffix)) END AS base, _suffix AS quote
FROM cat_parsed WHERE type = 'spot'
