SELECT request_id, asset_type, 'klines' AS data_type, symbol, freq, month AS period_start FROM req_months
UNION ALL
SELECT request_id, asset_type, 'trades', symbol, CAST(NULL AS VARCHAR), date FROM req_days
UNION ALL
SELECT request_id, asset_type, 'fundingrate', symbol, CAST(NULL AS VARCHAR), CAST(NULL AS DATE)
FROM req_effective WHERE data_type = 'fundingrate'
