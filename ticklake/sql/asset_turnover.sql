, amounts AS (
  SELECT 'spot' AS market, archive, landed_at, line_no, any_value(volume) AS base, any_value(price * volume) AS quote FROM spot_scan GROUP BY ALL
  UNION ALL SELECT 'contract', archive, landed_at, line_no, any_value(home_notional), any_value(foreign_notional) FROM contract_scan GROUP BY ALL
),
days AS (
  SELECT f.market, f.symbol, CAST(f.event_time AS DATE) AS day, sum(a.quote) AS value, CASE WHEN sum(a.base) <> 0 THEN sum(a.quote) / sum(a.base) END AS vwap
  FROM first_trades f JOIN amounts a ON a.market = f.market AND a.archive = f.archive AND a.landed_at = f.landed_at AND a.line_no = f.line_no
  WHERE f.event_time IS NOT NULL GROUP BY 1, 2, 3
),
p AS (SELECT day, symbol, vwap FROM days WHERE market = 'spot' AND vwap > 0),
valued AS (
  SELECT d.day, i.base, d.value, CASE WHEN i.quote IN ('USDT', 'USD') THEN 1 ELSE coalesce(a.vwap, 1 / b.vwap, c.vwap / e.vwap) END AS rate
  FROM days d JOIN instruments i ON i.asset_type = d.market AND i.id = d.symbol AND i.base IS NOT NULL AND i.quote IS NOT NULL
  LEFT JOIN p a ON a.day = d.day AND a.symbol = i.quote || 'USDT' LEFT JOIN p b ON b.day = d.day AND b.symbol = 'USDT' || i.quote
  LEFT JOIN p c ON c.day = d.day AND c.symbol = 'BTCUSDT' LEFT JOIN p e ON e.day = d.day AND e.symbol = 'BTC' || i.quote
),
sums AS (
  SELECT day, base, count(*) AS n_pairs, count(*) FILTER (WHERE rate IS NULL) AS n_unconverted, coalesce(sum(value * rate), 0) AS turnover_usdt
  FROM valued GROUP BY day, base
)
SELECT *, CASE WHEN sum(turnover_usdt) OVER (PARTITION BY day) <> 0 THEN turnover_usdt / sum(turnover_usdt) OVER (PARTITION BY day) END AS share,
  rank() OVER (PARTITION BY day ORDER BY turnover_usdt DESC) AS place
FROM sums
