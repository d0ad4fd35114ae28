, t AS (
  SELECT f.*, CAST(round(CASE f.market WHEN 'spot' THEN CAST(s.f[3] AS DECIMAL(18, 9)) * CAST(s.f[4] AS DECIMAL(18, 9))
                                ELSE CAST(c.f[10] AS DECIMAL(38, 18)) END, 8) * 100000000 AS HUGEINT) AS units
  FROM first_trades f
  LEFT JOIN (SELECT DISTINCT archive, landed_at, line_no, f FROM spot_fields) s ON f.market = 'spot' AND s.archive = f.archive AND s.landed_at = f.landed_at AND s.line_no = f.line_no
  LEFT JOIN (SELECT DISTINCT archive, landed_at, line_no, f FROM contract_fields) c ON f.market = 'contract' AND c.archive = f.archive AND c.landed_at = f.landed_at AND c.line_no = f.line_no
  WHERE f.event_time IS NOT NULL
),
n AS (
  SELECT *, CAST(sum(units) OVER w - units AS HUGEINT) AS before, CAST(sum(units) OVER (PARTITION BY market, symbol) AS HUGEINT) AS total
  FROM t WINDOW w AS (PARTITION BY market, symbol ORDER BY event_time, id_num, id_text ROWS UNBOUNDED PRECEDING)
)
SELECT market, symbol, CAST(CASE WHEN total > 0 THEN least(1000 * before // total, 999) ELSE 0 END AS BIGINT) AS bar,
  min(event_time) AS first_time, max(event_time) AS last_time, arg_min(price, (event_time, id_num, id_text)) AS open,
  max(price) AS high, min(price) AS low, arg_max(price, (event_time, id_num, id_text)) AS close,
  sum(size) AS volume, sum(units) / 1e8 AS notional, count(*) AS n_trades
FROM n GROUP BY 1, 2, 3
