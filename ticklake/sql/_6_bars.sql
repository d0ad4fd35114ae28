-- Bars from deduplicated trades at all twelve frequencies, and rollups of stored one-minute klines.
b_freqs AS (
  SELECT * FROM (VALUES ('1m', 1), ('5m', 5), ('15m', 15), ('30m', 30), ('60m', 60), ('2h', 120), ('4h', 240),
                        ('6h', 360), ('12h', 720), ('1d', 1440), ('1w', NULL), ('1M', NULL)) AS t(freq, minutes)
),
b_trades AS (
  SELECT t.*, f.freq,
    CASE WHEN f.freq = '1w' THEN date_trunc('week', t.event_time) WHEN f.freq = '1M' THEN date_trunc('month', t.event_time)
         ELSE make_timestamp(epoch_us(t.event_time) - (epoch_us(t.event_time) % (f.minutes * CAST(60000000 AS BIGINT)) + f.minutes * CAST(60000000 AS BIGINT)) % (f.minutes * CAST(60000000 AS BIGINT))) END AS start
  FROM first_trades t CROSS JOIN b_freqs f
),
b_bars AS (
  SELECT market, symbol, freq, start,
    arg_min(price, (event_time, id_num, id_text)) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, (event_time, id_num, id_text)) AS close, sum(size) AS volume, sum(price * size) AS turnover,
    count(*) AS n_trades
  FROM b_trades GROUP BY market, symbol, freq, start
)
