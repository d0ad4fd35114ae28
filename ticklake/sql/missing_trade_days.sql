SELECT DISTINCT asset_type, symbol, date FROM req_days d
WHERE NOT EXISTS (SELECT 1 FROM lake_inv l WHERE l.data_type = 'trades' AND l.length > 0
                  AND l.asset_type = d.asset_type AND l.symbol = d.symbol AND l.period_start = d.date)
