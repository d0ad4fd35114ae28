SELECT asset_type, data_type, symbol, freq, period_start,
  CASE WHEN max(length) > 0 THEN 'ok' ELSE 'failed' END AS status,
  CASE WHEN max(length) > 0 THEN max(modified_at) FILTER (WHERE length > 0) ELSE max(modified_at) END AS fetched_at,
  count(*) AS n_files
FROM lake_inv GROUP BY ALL
