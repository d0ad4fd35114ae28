SELECT asset_type, freq, symbol, period_start AS month, max(modified_at) AS modified_at
FROM lake_inv WHERE data_type = 'klines' AND length > 0
GROUP BY asset_type, freq, symbol, period_start
HAVING period_start + INTERVAL 1 MONTH <= TIMESTAMPTZ '2024-03-14 12:00:00+00'
   AND max(modified_at) < CAST(period_start + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC'
