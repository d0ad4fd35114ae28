SELECT coalesce(k.asset_type, t.market) AS market, coalesce(k.symbol, t.symbol) AS symbol, coalesce(k.freq, t.freq) AS freq,
  coalesce(k.timestamp, t.start) AS start, k.asset_type IS NOT NULL AS in_klines, t.market IS NOT NULL AS in_trades,
  k.close AS kline_close, t.close AS trade_close, k.close - t.close AS close_diff,
  k.volume AS kline_volume, t.volume AS trade_volume, k.volume - t.volume AS volume_diff
FROM k_klines k FULL OUTER JOIN b_bars t
  ON k.asset_type = t.market AND k.symbol = t.symbol AND k.freq = t.freq AND k.timestamp = t.start
