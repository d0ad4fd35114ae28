-- Catalog entries in array order with their raw text fields, then times, symbols and clamps.
cat_scan AS (
  SELECT market AS asset_type, CAST(i AS INTEGER) AS pos,
         json_extract_string(syms, '$[' || i || '].id') AS id,
         json_extract_string(syms, '$[' || i || '].type') AS type,
         json_extract_string(syms, '$[' || i || '].availableSince') AS available_since,
         json_extract_string(syms, '$[' || i || '].availableTo') AS available_to
  FROM (SELECT market, syms, unnest(range(CAST(coalesce(json_array_length(syms), 0) AS BIGINT))) AS i
        FROM (SELECT market, json_extract(doc, '$.datasets.symbols') AS syms FROM catalog_docs))
),
cat_times AS (
  SELECT *,
    CASE WHEN regexp_matches(available_since, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]*)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
      THEN try_strptime(substr(available_since, 1, 19), '%Y-%m-%dT%H:%M:%S')
           - to_seconds(CASE WHEN regexp_matches(available_since, '[+-][0-9]{2}:[0-9]{2}$')
                 THEN (CASE WHEN substr(available_since, -6, 1) = '-' THEN -1 ELSE 1 END)
                      * (CAST(substr(available_since, -5, 2) AS INT) * 3600 + CAST(substr(available_since, -2, 2) AS INT) * 60)
                 ELSE 0 END) END AS since_utc,
    CASE WHEN regexp_matches(available_to, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]*)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
      THEN try_strptime(substr(available_to, 1, 19), '%Y-%m-%dT%H:%M:%S')
           - to_seconds(CASE WHEN regexp_matches(available_to, '[+-][0-9]{2}:[0-9]{2}$')
                 THEN (CASE WHEN substr(available_to, -6, 1) = '-' THEN -1 ELSE 1 END)
                      * (CAST(substr(available_to, -5, 2) AS INT) * 3600 + CAST(substr(available_to, -2, 2) AS INT) * 60)
                 ELSE 0 END) END AS to_utc
  FROM cat_scan
),
cat_parsed AS (
  SELECT *,
    CASE WHEN type = 'spot' THEN
      CASE WHEN suffix(id, 'USDT') THEN 'USDT' WHEN suffix(id, 'USDC') THEN 'USDC' WHEN suffix(id, 'USDE') THEN 'USDE'
           WHEN suffix(id, 'EUR') THEN 'EUR' WHEN suffix(id, 'BRL') THEN 'BRL' WHEN suffix(id, 'PLN') THEN 'PLN'
           WHEN suffix(id, 'TRY') THEN 'TRY' WHEN suffix(id, 'SOL') THEN 'SOL' WHEN suffix(id, 'BTC') THEN 'BTC'
           WHEN suffix(id, 'ETH') THEN 'ETH' WHEN suffix(id, 'DAI') THEN 'DAI' WHEN suffix(id, 'BRZ') THEN 'BRZ' END
    WHEN type = 'future' THEN 'FUTURE'
    WHEN type = 'perpetual' THEN
      CASE WHEN suffix(id, 'USDT') THEN 'USDT' WHEN suffix(id, 'PERP') THEN 'PERP' WHEN suffix(id, 'USD') THEN 'USD' END
    END AS _suffix
  FROM cat_times
),
cat_entries AS (
  SELECT asset_type, pos, id, type, available_since, available_to, since_utc, to_utc,
    CASE WHEN type = 'future' OR _suffix IS NULL THEN NULL ELSE left(id, length(id) - length(_suffix)) END AS base,
    CASE WHEN _suffix = 'PERP' THEN 'USDC' ELSE _suffix END AS quote,
    greatest(since_utc, TIMESTAMP '2020-12-18 00:00:00') AS start_date,
    least(to_utc, TIMESTAMP '2024-03-13 12:00:00') AS end_date
  FROM cat_parsed
  WHERE pos >= CASE asset_type WHEN 'spot' THEN 1 WHEN 'contract' THEN 2 ELSE 0 END
),
instruments AS (
  SELECT asset_type, id, type, start_date, end_date, base, quote
  FROM cat_entries QUALIFY row_number() OVER (PARTITION BY asset_type, id ORDER BY pos DESC) = 1
),
instruments_q AS (
  SELECT CAST(NULL AS VARCHAR) AS filter_quote, * FROM instruments
  UNION ALL
  SELECT quote AS filter_quote, asset_type, id, type, start_date, end_date, base, quote
  FROM cat_entries WHERE quote IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY asset_type, quote, id ORDER BY pos DESC) = 1
)
