SELECT u.asset_type, 'klines' AS data_type, u.symbol, u.freq, u.unit_month AS period_start, coalesce(c.n, 0) AS n_rows
FROM (SELECT DISTINCT asset_type, symbol, freq, unit_month FROM kline_pages) u
LEFT JOIN (SELECT asset_type, symbol, freq, CAST(date_trunc('month', timestamp) AS DATE) AS unit_month, count(*) AS n
           FROM k_klines GROUP BY ALL) c USING (asset_type, symbol, freq, unit_month)
UNION ALL
SELECT 'spot', 'trades', a.symbol, NULL, a.date, coalesce(c.n, 0)
FROM spot_first a LEFT JOIN (SELECT archive, count(*) AS n FROM spot_scan WHERE reason IS NULL GROUP BY archive) c USING (archive)
UNION ALL
SELECT 'contract', 'trades', a.symbol, NULL, a.date, coalesce(c.n, 0)
FROM contract_first a LEFT JOIN (SELECT archive, count(*) AS n FROM contract_scan WHERE reason IS NULL GROUP BY archive) c USING (archive)
