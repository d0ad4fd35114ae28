, h AS (SELECT market, symbol, start, close, volume FROM b_bars WHERE freq = '60m'),
bought AS (
  SELECT f.market, f.symbol, date_trunc('hour', f.event_time) AS start, sum(f.size) AS size
  FROM first_trades f JOIN (SELECT 'spot' AS market, archive, landed_at, line_no, any_value(side) AS side FROM spot_scan GROUP BY ALL
                            UNION ALL SELECT 'contract', archive, landed_at, line_no, any_value(side) FROM contract_scan GROUP BY ALL) s
    ON s.market = f.market AND s.archive = f.archive AND s.landed_at = f.landed_at AND s.line_no = f.line_no
  WHERE lower(s.side) = 'buy' GROUP BY 1, 2, 3
),
r AS (
  SELECT h.*, CASE WHEN a.close <> 0 THEN h.close / a.close - 1 END AS return_1h, CASE WHEN b.close <> 0 THEN h.close / b.close - 1 END AS return_24h
  FROM h LEFT JOIN h a ON a.market = h.market AND a.symbol = h.symbol AND a.start = h.start - INTERVAL 1 HOUR
         LEFT JOIN h b ON b.market = h.market AND b.symbol = h.symbol AND b.start = h.start - INTERVAL 24 HOUR
),
v AS (
  SELECT x.market, x.symbol, x.start, stddev_samp(y.return_1h) AS volatility
  FROM r x JOIN r y ON y.market = x.market AND y.symbol = x.symbol AND y.start > x.start - INTERVAL 24 HOUR AND y.start <= x.start GROUP BY 1, 2, 3
),
rates AS (
  SELECT r.market, r.symbol, r.start, arg_max(f.fundingrate, (f.timestamp, -f.row_no)) AS rate
  FROM r JOIN f_rows f ON r.market = 'contract' AND f.export_symbol = r.symbol AND f.timestamp <= r.start + INTERVAL 1 HOUR GROUP BY 1, 2, 3
)
SELECT r.market, r.symbol, r.start, r.close, r.return_1h, r.return_24h, v.volatility AS volatility_24h,
  CASE WHEN r.volume <> 0 THEN coalesce(b.size, 0) / r.volume END AS buy_share, rates.rate AS funding_rate, n.return_1h AS next_return
FROM r LEFT JOIN v USING (market, symbol, start) LEFT JOIN bought b USING (market, symbol, start) LEFT JOIN rates USING (market, symbol, start)
  LEFT JOIN r n ON n.market = r.market AND n.symbol = r.symbol AND n.start = r.start + INTERVAL 1 HOUR
