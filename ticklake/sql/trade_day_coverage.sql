SELECT s.asset_type AS market, s.symbol,
  count(e.date) AS days_expected,
  count(e.date) FILTER (WHERE l.date IS NOT NULL) AS days_landed,
  count(e.date) FILTER (WHERE st.date IS NOT NULL) AS days_stored,
  count(e.date) FILTER (WHERE l.date IS NULL AND st.date IS NULL) AS days_missing
FROM (SELECT 'spot' AS asset_type, symbol FROM spot_archives WHERE symbol IS NOT NULL AND date IS NOT NULL
      UNION SELECT 'contract', symbol FROM contract_archives WHERE symbol IS NOT NULL AND date IS NOT NULL
      UNION SELECT asset_type, symbol FROM lake_inv WHERE data_type = 'trades') s
LEFT JOIN (SELECT asset_type, id AS symbol,
             CAST(unnest(generate_series(greatest(CAST(start_date AS DATE), DATE '2023-12-01'),
                                          least(CAST(end_date AS DATE), DATE '2024-03-13'), INTERVAL 1 DAY)) AS DATE) AS date
           FROM instruments WHERE greatest(CAST(start_date AS DATE), DATE '2023-12-01') <= least(CAST(end_date AS DATE), DATE '2024-03-13')) e
  ON e.asset_type = s.asset_type AND e.symbol = s.symbol
LEFT JOIN (SELECT DISTINCT 'spot' AS asset_type, symbol, date FROM spot_archives
           UNION SELECT 'contract', symbol, date FROM contract_archives) l
  ON l.asset_type = e.asset_type AND l.symbol = e.symbol AND l.date = e.date
LEFT JOIN (SELECT DISTINCT asset_type, symbol, period_start AS date FROM lake_inv WHERE data_type = 'trades' AND length > 0) st
  ON st.asset_type = e.asset_type AND st.symbol = e.symbol AND st.date = e.date
GROUP BY s.asset_type, s.symbol
