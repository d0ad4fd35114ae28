, c AS (
  SELECT market, symbol, row_number() OVER w AS n, close, lead(close) OVER w AS next_close,
    avg(close) OVER (w ROWS 4 PRECEDING) AS m5, avg(close) OVER (w ROWS 9 PRECEDING) AS m10,
    avg(close) OVER (w ROWS 19 PRECEDING) AS m20, avg(close) OVER (w ROWS 49 PRECEDING) AS m50
  FROM b_bars WHERE freq = '1d' AND close > 0 WINDOW w AS (PARTITION BY market, symbol ORDER BY start)
),
s AS (
  SELECT market, symbol, p.fast, p.slow, n, next_close / close AS growth,
    CASE p.fast WHEN 5 THEN m5 WHEN 10 THEN m10 ELSE m20 END > CASE p.slow WHEN 20 THEN m20 ELSE m50 END * (1 + 1e-9) AS held
  FROM c JOIN (VALUES (5, 20), (10, 20), (5, 50), (10, 50), (20, 50)) AS p(fast, slow) ON n >= p.slow WHERE next_close IS NOT NULL
),
e AS (
  SELECT *, exp(sum(CASE WHEN held THEN ln(growth) ELSE 0 END) OVER (PARTITION BY market, symbol, fast, slow ORDER BY n)) AS equity FROM s
),
d AS (
  SELECT *, 1 - equity / greatest(1, max(equity) OVER (PARTITION BY market, symbol, fast, slow ORDER BY n)) AS drawdown FROM e
)
SELECT market, symbol, fast, slow, count(*) AS n_steps, count(*) FILTER (WHERE held) AS n_held,
  arg_max(equity, n) - 1 AS total_return, max(drawdown) AS max_drawdown
FROM d GROUP BY market, symbol, fast, slow
