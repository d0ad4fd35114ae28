SELECT asset_type, data_type, symbol, freq, period_start, min(request_id) AS request_id, any_value(action) AS action
FROM (
  SELECT asset_type, 'trades' AS data_type, symbol, CAST(NULL AS VARCHAR) AS freq, date AS period_start, request_id, 'fetch' AS action
  FROM req_days d
  WHERE NOT EXISTS (SELECT 1 FROM lake_inv l WHERE l.data_type = 'trades' AND l.length > 0
                    AND l.asset_type = d.asset_type AND l.symbol = d.symbol AND l.period_start = d.date)
  UNION ALL
  SELECT m.asset_type, 'klines', m.symbol, m.freq, m.month, m.request_id,
    CASE WHEN s.latest IS NULL THEN 'fetch'
         WHEN CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP) <= TIMESTAMP '2024-03-14 12:00:00'
              AND timezone('UTC', s.latest) >= CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP) THEN 'skip'
         ELSE 'refresh' END
  FROM req_months m
  LEFT JOIN (SELECT asset_type, freq, symbol, period_start, max(modified_at) AS latest FROM lake_inv
             WHERE data_type = 'klines' AND length > 0 GROUP BY ALL) s
    ON s.asset_type = m.asset_type AND s.freq = m.freq AND s.symbol = m.symbol AND s.period_start = m.month
  UNION ALL
  SELECT asset_type, 'fundingrate', symbol, NULL, NULL, request_id, 'fetch' FROM req_effective WHERE data_type = 'fundingrate'
)
WHERE action <> 'skip'
GROUP BY asset_type, data_type, symbol, freq, period_start
