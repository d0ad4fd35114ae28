SELECT asset_type, symbol, freq, month, page_no,
  'https://api.tickvault.example/v5/market/kline?' || concat_ws('&',
     CASE WHEN category IS NOT NULL THEN 'category=' || url_encode(category) END,
     CASE WHEN symbol IS NOT NULL THEN 'symbol=' || url_encode(symbol) END,
     CASE WHEN interval_code IS NOT NULL THEN 'interval=' || url_encode(interval_code) END,
     CASE WHEN start_ms IS NOT NULL THEN 'start=' || CAST(start_ms AS VARCHAR) END,
     'limit=1000') AS url
FROM (
  SELECT asset_type, symbol, freq, month, CAST(page_no AS INTEGER) AS page_no, lo + page_no * step AS start_ms,
    CASE WHEN asset_type = 'spot' THEN 'spot'
         WHEN asset_type = 'contract' AND (suffix(symbol, 'USDT') OR suffix(symbol, 'USDC')) THEN 'linear'
         WHEN asset_type = 'contract' AND suffix(symbol, 'USD') THEN 'inverse' END AS category,
    CASE freq WHEN '1m' THEN '1' WHEN '5m' THEN '5' WHEN '15m' THEN '15' WHEN '30m' THEN '30' WHEN '60m' THEN '60'
              WHEN '2h' THEN '120' WHEN '4h' THEN '240' WHEN '6h' THEN '360' WHEN '12h' THEN '720'
              WHEN '1d' THEN 'D' WHEN '1w' THEN 'W' WHEN '1M' THEN 'M' END AS interval_code
  FROM (
    SELECT *, unnest(range(CASE WHEN step = 0 THEN 1 ELSE CAST(ceil((hi - lo) / step) AS BIGINT) END)) AS page_no
    FROM (
      SELECT DISTINCT asset_type, symbol, freq, month,
        epoch_ms(CAST(month AS TIMESTAMP)) AS lo, epoch_ms(CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)) AS hi,
        CAST(60000000 AS BIGINT) * CASE freq WHEN '1m' THEN 1 WHEN '5m' THEN 5 WHEN '15m' THEN 15 WHEN '30m' THEN 30 WHEN '60m' THEN 60
                       WHEN '2h' THEN 120 WHEN '4h' THEN 240 WHEN '6h' THEN 360 WHEN '12h' THEN 720 ELSE 0 END AS step
      FROM req_months)))
