SELECT request_id, symbol, month AS period_start,
       '/lake/data/' || asset_type || '/klines/' || freq || '/' || symbol || '_kline_' || strftime(month, '%Y-%m') || '.parquet' AS path
FROM req_months
UNION ALL
SELECT request_id, symbol, date,
       '/lake/data/' || asset_type || '/trades/' || strftime(date, '%Y-%m-%d') || '/' || symbol || strftime(date, '%Y-%m-%d') || '.parquet'
FROM req_days
UNION ALL
SELECT request_id, symbol, CAST(NULL AS DATE), CAST(NULL AS VARCHAR) FROM req_effective WHERE data_type = 'fundingrate'
