-- Funding export links, typed sheet rows and the rows each symbol's latest export loads.
f_links AS (
  SELECT export_id, symbol, requested_at, ok,
         CASE WHEN ok THEN u END AS download_url, CASE WHEN NOT ok THEN m END AS error
  FROM (SELECT *, coalesce(TRY_CAST(c AS DECIMAL(38, 10)) = 0 AND u IS NOT NULL AND u <> '', false) AS ok
        FROM (SELECT *, CASE WHEN json_valid(response) THEN json_extract_string(response, '$.ret_code') END AS c,
                        CASE WHEN json_valid(response) THEN json_extract_string(response, '$.result.downloadUrl') END AS u,
                        CASE WHEN json_valid(response) THEN json_extract_string(response, '$.ret_msg') END AS m
              FROM funding_exports))
),
f_sheet AS (
  SELECT workbook, row_no, cells[1] AS time_text, cells[2] AS symbol, cells[3] AS rate_text FROM funding_rows WHERE row_no <> 1
),
f_typed AS (
  SELECT workbook, row_no, time_text, symbol, rate_text,
    CASE WHEN ts IS NULL THEN 'bad_time' WHEN rate IS NULL THEN 'bad_rate' END AS reason,
    CASE WHEN ts IS NOT NULL AND rate IS NOT NULL THEN ts END AS timestamp,
    CASE WHEN ts IS NOT NULL AND rate IS NOT NULL THEN rate END AS fundingrate
  FROM (SELECT *,
    CASE WHEN regexp_matches(time_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(time_text, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_matches(time_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$') THEN try_strptime(time_text, '%Y-%m-%dT%H:%M:%SZ')
         WHEN regexp_matches(time_text, '^[0-9]+(\.[0-9]+)?$')
         THEN TIMESTAMP '1899-12-30 00:00:00' + to_seconds(CAST(round(CAST(time_text AS DECIMAL(38, 12)) * 86400, 0) AS BIGINT)) END AS ts,
    CASE WHEN regexp_matches(rate_text, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(rate_text AS DOUBLE))
         THEN TRY_CAST(rate_text AS DOUBLE) END AS rate
    FROM f_sheet)
),
f_exports AS (
  SELECT export_id, symbol AS export_symbol, regexp_extract(download_url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS p
  FROM f_links WHERE ok
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY requested_at DESC, export_id DESC) = 1
),
f_rows AS (
  SELECT e.export_symbol, t.timestamp, t.symbol, t.fundingrate, t.row_no
  FROM f_typed t JOIN f_exports e ON t.workbook = regexp_extract(e.p, '([^/]*)$', 1)
  WHERE t.reason IS NULL
)
