-- Trade archive lines split by position and typed; symbol and date from the archive name.
spot_fields AS (
  SELECT archive, landed_at, line_no, line,
    CASE WHEN regexp_matches(archive, '^([^/]+)/([^/]+)/([^/]*?)_?([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\.gz$')
         THEN regexp_extract(archive, '^([^/]+)/([^/]+)/([^/]*?)_?([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\.gz$', 2) END AS symbol,
    CAST(try_strptime(regexp_extract(archive, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\.gz$', 1), '%Y-%m-%d') AS DATE) AS date,
    list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: trim(x)) AS f
  FROM spot_trade_lines
  WHERE line_no <> 1 AND trim(regexp_replace(line, '\r$', '')) <> ''
),
spot_typed AS (
  SELECT *,
    CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS _id,
    CASE WHEN regexp_matches(f[2], '^[+-]?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END AS _ts,
    CASE WHEN regexp_matches(f[3], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(f[3] AS DOUBLE)) THEN TRY_CAST(f[3] AS DOUBLE) END AS _price,
    CASE WHEN regexp_matches(f[4], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(f[4] AS DOUBLE)) THEN TRY_CAST(f[4] AS DOUBLE) END AS _volume,
    CASE WHEN f[5] <> '' THEN f[5] END AS _side
  FROM spot_fields
),
spot_scan AS (
  SELECT archive, landed_at, line_no, line, symbol, date, r AS reason,
    CASE WHEN r IS NULL THEN _id END AS id, CASE WHEN r IS NULL THEN _ts END AS timestamp,
    CASE WHEN r IS NULL THEN _price END AS price, CASE WHEN r IS NULL THEN _volume END AS volume,
    CASE WHEN r IS NULL THEN _side END AS side,
    CASE WHEN r IS NULL THEN make_timestamp(_ts * 1000) END AS event_time
  FROM (SELECT *, CASE WHEN len(f) <> 5 THEN 'field_count'
                       WHEN _id IS NULL OR _ts IS NULL OR _price IS NULL OR _volume IS NULL OR _side IS NULL THEN 'bad_value' END AS r
        FROM spot_typed)
),
contract_fields AS (
  SELECT archive, landed_at, line_no, line,
    CASE WHEN regexp_matches(archive, '^([^/]+)/([^/]+)/([^/]*?)_?([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\.gz$')
         THEN regexp_extract(archive, '^([^/]+)/([^/]+)/([^/]*?)_?([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\.gz$', 2) END AS symbol,
    CAST(try_strptime(regexp_extract(archive, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\.gz$', 1), '%Y-%m-%d') AS DATE) AS date,
    list_transform(string_split(regexp_replace(line, '\r$', ''), ','), lambda x: trim(x)) AS f
  FROM contract_trade_lines
  WHERE line_no <> 1 AND trim(regexp_replace(line, '\r$', '')) <> ''
),
contract_typed AS (
  SELECT *,
    list_transform([f[1], f[4], f[5], f[8], f[9], f[10]],
      lambda x: CASE WHEN regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(x AS DOUBLE))
                THEN TRY_CAST(x AS DOUBLE) END) AS nums
  FROM contract_fields
),
contract_scan AS (
  SELECT archive, landed_at, line_no, line, symbol, date, r AS reason,
    CASE WHEN r IS NULL THEN nums[1] END AS timestamp, CASE WHEN r IS NULL THEN f[2] END AS line_symbol,
    CASE WHEN r IS NULL THEN f[3] END AS side, CASE WHEN r IS NULL THEN nums[2] END AS size,
    CASE WHEN r IS NULL THEN nums[3] END AS price, CASE WHEN r IS NULL THEN f[6] END AS tick_direction,
    CASE WHEN r IS NULL THEN f[7] END AS trd_match_id, CASE WHEN r IS NULL THEN nums[4] END AS gross_value,
    CASE WHEN r IS NULL THEN nums[5] END AS home_notional, CASE WHEN r IS NULL THEN nums[6] END AS foreign_notional,
    CASE WHEN r IS NULL THEN make_timestamp(CAST(floor(TRY_CAST(f[1] AS DECIMAL(38, 18)) * 1000000) AS BIGINT)) END AS event_time
  FROM (SELECT *, CASE WHEN len(f) <> 10 THEN 'field_count'
                       WHEN list_contains(list_transform(nums, lambda x: x IS NULL), true) OR coalesce(f[2], '') = '' OR coalesce(f[3], '') = '' THEN 'bad_value' END AS r
        FROM contract_typed)
),
valid_trades AS (
  SELECT 'spot' AS market, symbol, CAST(id AS VARCHAR) AS trade_id, id AS id_num, CAST(NULL AS VARCHAR) AS id_text,
         event_time, price, volume AS size, landed_at, archive, line_no
  FROM spot_scan WHERE reason IS NULL
  UNION ALL
  SELECT 'contract', symbol, trd_match_id, NULL, trd_match_id, event_time, price, size, landed_at, archive, line_no
  FROM contract_scan WHERE reason IS NULL
),
first_trades AS (
  SELECT * FROM valid_trades
  QUALIFY row_number() OVER (PARTITION BY market, symbol, trade_id ORDER BY landed_at, archive, line_no) = 1
)
,
spot_archives AS (
  SELECT archive, min(landed_at) AS landed_at,
    CASE WHEN regexp_matches(archive, '^([^/]+)/([^/]+)/([^/]*?)_?([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\.gz$')
         THEN regexp_extract(archive, '^([^/]+)/([^/]+)/([^/]*?)_?([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\.gz$', 2) END AS symbol,
    CAST(try_strptime(regexp_extract(archive, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\.gz$', 1), '%Y-%m-%d') AS DATE) AS date
  FROM spot_trade_lines GROUP BY archive
),
contract_archives AS (
  SELECT archive, min(landed_at) AS landed_at,
    CASE WHEN regexp_matches(archive, '^([^/]+)/([^/]+)/([^/]*?)_?([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\.gz$')
         THEN regexp_extract(archive, '^([^/]+)/([^/]+)/([^/]*?)_?([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\.gz$', 2) END AS symbol,
    CAST(try_strptime(regexp_extract(archive, '([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\.gz$', 1), '%Y-%m-%d') AS DATE) AS date
  FROM contract_trade_lines GROUP BY archive
),
spot_first AS (
  SELECT * FROM spot_archives WHERE symbol IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at, archive) = 1
),
contract_first AS (
  SELECT * FROM contract_archives WHERE symbol IS NOT NULL AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at, archive) = 1
)
