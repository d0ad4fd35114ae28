SELECT u.asset_type, u.symbol, u.freq, u.month, s.latest IS NOT NULL AS stored,
  CASE WHEN s.latest IS NULL THEN 'fetch'
       WHEN CAST(u.month + INTERVAL 1 MONTH AS TIMESTAMP) <= TIMESTAMP '2024-03-14 12:00:00' THEN 'skip'
       ELSE 'refresh' END AS action
FROM (SELECT DISTINCT asset_type, symbol, freq, month FROM req_months) u
LEFT JOIN (SELECT asset_type, freq, symbol, period_start, max(modified_at) AS latest FROM lake_inv
           WHERE data_type = 'klines' AND length > 0 GROUP BY ALL) s
  ON s.asset_type = u.asset_type AND s.freq = u.freq AND s.symbol = u.symbol AND s.period_start = u.month
