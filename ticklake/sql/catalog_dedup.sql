SELECT asset_type, id, pos, count(*) OVER (PARTITION BY asset_type, id) AS n_entries FROM cat_entries
QUALIFY row_number() OVER (PARTITION BY asset_type, id ORDER BY pos DESC) = 1
