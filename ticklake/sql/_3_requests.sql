-- Request bounds as UTC instants, resolved windows, checks, selected symbols and effective windows.
req_times AS (
  SELECT *,
    CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(start_date, '%Y-%m-%d')
         WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?$')
         THEN try_strptime(substr(start_date, 1, 10) || ' ' || substr(start_date, 12, 8), '%Y-%m-%d %H:%M:%S')
              - to_seconds(CASE WHEN regexp_matches(start_date, '[+-][0-9]{2}:[0-9]{2}$')
                  THEN (CASE WHEN substr(start_date, -6, 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(substr(start_date, -5, 2) AS INT) * 3600 + CAST(substr(start_date, -2, 2) AS INT) * 60)
                  ELSE 0 END) END AS start_utc,
    CASE WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(end_date, '%Y-%m-%d')
         WHEN regexp_matches(end_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?$')
         THEN try_strptime(substr(end_date, 1, 10) || ' ' || substr(end_date, 12, 8), '%Y-%m-%d %H:%M:%S')
              - to_seconds(CASE WHEN regexp_matches(end_date, '[+-][0-9]{2}:[0-9]{2}$')
                  THEN (CASE WHEN substr(end_date, -6, 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(substr(end_date, -5, 2) AS INT) * 3600 + CAST(substr(end_date, -2, 2) AS INT) * 60)
                  ELSE 0 END) END AS end_utc
  FROM download_requests
),
req_win AS (
  SELECT request_id,
    CASE WHEN start_date IS NULL THEN TIMESTAMP '2020-12-18 00:00:00' ELSE start_utc END AS window_start,
    CASE WHEN end_date IS NULL THEN TIMESTAMP '2024-03-13 12:00:00'
         WHEN end_utc IS NOT NULL THEN least(end_utc, TIMESTAMP '2024-03-13 12:00:00') END AS window_end,
    (start_date IS NULL OR start_utc IS NOT NULL) AND (end_date IS NULL OR end_utc IS NOT NULL) AS _parsed
  FROM req_times
),
req_scope AS (
  SELECT * FROM download_requests
  WHERE asset_type IN ('spot', 'contract')
    AND (quote_currency IS NULL
         OR (asset_type = 'spot' AND quote_currency IN ('EUR','BRL','PLN','TRY','SOL','BTC','ETH','DAI','BRZ','USDT','USDC','USDE'))
         OR (asset_type = 'contract' AND quote_currency IN ('USD','USDT','USDC','FUTURE')))
),
req_listed AS (
  SELECT DISTINCT request_id, asset_type, quote_currency, symbol
  FROM (SELECT request_id, asset_type, quote_currency, unnest(symbols) AS symbol FROM req_scope WHERE len(symbols) > 0)
),
req_unknown AS (
  SELECT request_id, asset_type, symbol FROM req_listed l
  WHERE NOT EXISTS (SELECT 1 FROM instruments_q i WHERE i.asset_type = l.asset_type
                    AND i.filter_quote IS NOT DISTINCT FROM l.quote_currency AND i.id = l.symbol)
),
req_checks AS (
  SELECT r.request_id,
    CASE WHEN r.asset_type IS NULL OR r.asset_type NOT IN ('spot', 'contract') THEN 'bad_asset_type'
         WHEN r.data_type IS NULL OR r.data_type NOT IN ('klines', 'trades', 'fundingrate') THEN 'bad_data_type'
         WHEN r.data_type = 'klines' AND (r.freq IS NULL OR r.freq NOT IN ('1m','5m','15m','30m','60m','2h','4h','6h','12h','1d','1w','1M')) THEN 'bad_freq'
         WHEN NOT (r.quote_currency IS NULL
              OR (r.asset_type = 'spot' AND r.quote_currency IN ('EUR','BRL','PLN','TRY','SOL','BTC','ETH','DAI','BRZ','USDT','USDC','USDE'))
              OR (r.asset_type = 'contract' AND r.quote_currency IN ('USD','USDT','USDC','FUTURE'))) THEN 'bad_quote'
         WHEN NOT (w._parsed AND coalesce(w.window_start <= w.window_end, false)) THEN 'bad_window'
         WHEN r.request_id IN (SELECT request_id FROM req_unknown) THEN 'unknown_symbol' END AS reason
  FROM download_requests r JOIN req_win w USING (request_id)
),
req_selected AS (
  SELECT r.request_id, r.asset_type, i.id AS symbol, i.start_date, i.end_date
  FROM req_scope r JOIN instruments_q i ON i.asset_type = r.asset_type AND i.filter_quote IS NOT DISTINCT FROM r.quote_currency
  WHERE r.symbols IS NULL OR len(r.symbols) = 0
  UNION ALL
  SELECT l.request_id, l.asset_type, i.id AS symbol, i.start_date, i.end_date
  FROM req_listed l JOIN instruments_q i ON i.asset_type = l.asset_type
    AND i.filter_quote IS NOT DISTINCT FROM l.quote_currency AND i.id = l.symbol
),
req_effective AS (
  SELECT s.request_id, s.asset_type, r.data_type, r.freq, s.symbol,
         greatest(w.window_start, s.start_date) AS window_start, least(w.window_end, s.end_date) AS window_end
  FROM req_selected s JOIN download_requests r USING (request_id) JOIN req_win w USING (request_id)
  JOIN req_checks c USING (request_id)
  WHERE c.reason IS NULL AND greatest(w.window_start, s.start_date) <= least(w.window_end, s.end_date)
),
req_months AS (
  SELECT request_id, asset_type, symbol, freq,
         CAST(unnest(generate_series(CAST(date_trunc('month', window_start) AS DATE), CAST(date_trunc('month', window_end) AS DATE), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM req_effective WHERE data_type = 'klines'
),
req_days AS (
  SELECT request_id, asset_type, symbol,
         CAST(unnest(generate_series(CAST(window_start AS DATE), CAST(window_end AS DATE), INTERVAL 1 DAY)) AS DATE) AS date
  FROM req_effective WHERE data_type = 'trades'
)
