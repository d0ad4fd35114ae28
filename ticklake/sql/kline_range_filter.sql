SELECT fetch_id, page_no, pos, asset_type, symbol, freq, unit_month, start_ms
FROM (SELECT *, CASE WHEN regexp_matches(start_time, '^[+-]?[0-9]+$') THEN TRY_CAST(start_time AS BIGINT) END AS start_ms,
             epoch_ms(CAST(unit_month AS TIMESTAMP)) AS lo, epoch_ms(CAST(unit_month + INTERVAL 1 MONTH AS TIMESTAMP)) AS hi
      FROM k_scan)
WHERE start_ms >= lo AND start_ms < hi
