SELECT asset_type, symbol, date,
  'https://archive.tickvault.example/' || CASE WHEN asset_type = 'spot' THEN 'spot' ELSE 'trading' END || '/' || symbol || '/'
    || symbol || CASE WHEN asset_type = 'spot' THEN '_' ELSE '' END || strftime(date, '%Y-%m-%d') || '.csv.gz' AS url,
  symbol || CASE WHEN asset_type = 'spot' THEN '_' ELSE '' END || strftime(date, '%Y-%m-%d') || '.csv.gz' AS file_name,
  strftime(date, '%Y-%m-%d') AS date_text
FROM (SELECT DISTINCT asset_type, symbol, date FROM req_days d
      WHERE NOT EXISTS (SELECT 1 FROM lake_inv l WHERE l.data_type = 'trades' AND l.length > 0
                        AND l.asset_type = d.asset_type AND l.symbol = d.symbol AND l.period_start = d.date))
