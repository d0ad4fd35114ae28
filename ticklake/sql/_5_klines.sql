-- Kline pages: distinct pages, bar arrays by position, typing, range filter, first arrivals and fetch status.
k_pages AS (
  SELECT fetch_id, asset_type, symbol, freq, unit_month, page_no, fetched_at,
    CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.result.list')) = 'ARRAY'
         THEN CAST(json_extract(body, '$.result.list[*]') AS JSON[]) END AS lst
  FROM (SELECT DISTINCT ON (fetch_id, page_no) * FROM kline_pages)
),
k_scan AS (
  SELECT fetch_id, asset_type, symbol, freq, unit_month, page_no, fetched_at, CAST(pos AS INTEGER) AS pos,
    json_extract_string(bar, '$[0]') AS start_time, json_extract_string(bar, '$[1]') AS open,
    json_extract_string(bar, '$[2]') AS high, json_extract_string(bar, '$[3]') AS low,
    json_extract_string(bar, '$[4]') AS close, json_extract_string(bar, '$[5]') AS volume,
    json_extract_string(bar, '$[6]') AS turnover
  FROM (SELECT *, unnest(lst) AS bar, generate_subscripts(lst, 1) - 1 AS pos FROM k_pages WHERE lst IS NOT NULL)
),
k_typed0 AS (
  SELECT *,
    CASE WHEN regexp_matches(start_time, '^[+-]?[0-9]+$') THEN TRY_CAST(start_time AS BIGINT) END AS _start,
    list_transform([open, high, low, close, volume, turnover],
      lambda x: CASE WHEN regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(x AS DOUBLE))
                THEN TRY_CAST(x AS DOUBLE) END) AS _m,
    epoch_ms(CAST(unit_month AS TIMESTAMP)) AS lo, epoch_ms(CAST(unit_month + INTERVAL 1 MONTH AS TIMESTAMP)) AS hi
  FROM k_scan
),
k_typed AS (
  SELECT fetch_id, asset_type, symbol, freq, unit_month, page_no, fetched_at, pos, start_time, lo, hi, reason,
    CASE WHEN reason IS NULL THEN _start END AS start_ms,
    CASE WHEN reason IS NULL THEN make_timestamp(_start * 1000) END AS timestamp,
    CASE WHEN reason IS NULL THEN _m[1] END AS open, CASE WHEN reason IS NULL THEN _m[2] END AS high,
    CASE WHEN reason IS NULL THEN _m[3] END AS low, CASE WHEN reason IS NULL THEN _m[4] END AS close,
    CASE WHEN reason IS NULL THEN _m[5] END AS volume, CASE WHEN reason IS NULL THEN _m[6] END AS turnover
  FROM (SELECT *, CASE WHEN start_time IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                            OR volume IS NULL OR turnover IS NULL THEN 'missing'
                       WHEN _start IS NULL OR list_contains(list_transform(_m, lambda x: x IS NULL), true) THEN 'bad_value' END AS reason
        FROM k_typed0)
),
k_kept AS (
  SELECT * FROM k_typed WHERE reason IS NULL AND start_ms >= lo AND start_ms < hi
  QUALIFY row_number() OVER (PARTITION BY fetch_id, start_ms ORDER BY page_no, pos) = 1
),
k_status AS (
  SELECT *, status = 'ok' AND row_number() OVER (PARTITION BY asset_type, symbol, freq, unit_month
                                                 ORDER BY status = 'ok' DESC, fetched_at DESC, fetch_id DESC) = 1 AS chosen
  FROM (
    SELECT p.fetch_id, any_value(p.asset_type) AS asset_type, any_value(p.symbol) AS symbol, any_value(p.freq) AS freq,
      any_value(p.unit_month) AS unit_month, min(p.fetched_at) AS fetched_at, CAST(count(*) AS INTEGER) AS n_pages,
      CASE WHEN bool_or(p.lst IS NULL) THEN 'failed' WHEN coalesce(any_value(k.n), 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
      CASE WHEN bool_or(p.lst IS NULL) THEN 0 ELSE coalesce(any_value(k.n), 0) END AS n_bars
    FROM k_pages p LEFT JOIN (SELECT fetch_id, count(*) AS n FROM k_kept GROUP BY fetch_id) k USING (fetch_id)
    GROUP BY p.fetch_id)
),
k_klines AS (
  SELECT asset_type, freq, symbol, timestamp, open, high, low, close, volume, turnover
  FROM k_kept WHERE fetch_id IN (SELECT fetch_id FROM k_status WHERE chosen)
)
,
pp_starts AS (
  SELECT fetch_id, page_no, TRY_CAST(start_time AS BIGINT) AS s,
         epoch_ms(CAST(unit_month AS TIMESTAMP)) AS lo, epoch_ms(CAST(unit_month + INTERVAL 1 MONTH AS TIMESTAMP)) AS hi
  FROM k_scan WHERE regexp_matches(start_time, '^[+-]?[0-9]+$') AND TRY_CAST(start_time AS BIGINT) IS NOT NULL
)
