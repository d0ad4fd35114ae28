SELECT asset_type, symbol, freq, timestamp, arg_min(open, m) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, m) AS close, sum(volume) AS volume, sum(turnover) AS turnover, count(*) AS n_bars
FROM (
  SELECT k.asset_type, k.symbol, f.freq, k.timestamp AS m, k.open, k.high, k.low, k.close, k.volume, k.turnover,
    CASE WHEN f.freq = '1w' THEN date_trunc('week', k.timestamp) WHEN f.freq = '1M' THEN date_trunc('month', k.timestamp)
         ELSE make_timestamp(epoch_us(k.timestamp) - (epoch_us(k.timestamp) % (f.minutes * CAST(60000000 AS BIGINT)) + f.minutes * CAST(60000000 AS BIGINT)) % (f.minutes * CAST(60000000 AS BIGINT))) END AS timestamp
  FROM k_klines k CROSS JOIN b_freqs f WHERE k.freq = '1m' AND f.freq <> '1m')
GROUP BY asset_type, symbol, freq, timestamp
