SELECT u.asset_type, u.freq, u.symbol, u.unit_month, u.missing_start
FROM (
  SELECT asset_type, freq, symbol, unit_month,
    unnest(CASE
      WHEN freq = '1M' THEN CASE WHEN ms <= last THEN [ms] ELSE [] END
      WHEN freq = '1w' THEN generate_series(ms + to_days(CAST((8 - isodow(ms)) % 7 AS INTEGER)), last, INTERVAL 7 DAY)
      WHEN minutes IS NOT NULL THEN generate_series(ms, last, to_minutes(CAST(minutes AS BIGINT)))
      ELSE [] END) AS missing_start
  FROM (SELECT s.*, CAST(s.unit_month AS TIMESTAMP) AS ms,
               least(timezone('UTC', s.fetched_at), CAST(s.unit_month + INTERVAL 1 MONTH AS TIMESTAMP) - INTERVAL 1 MICROSECOND) AS last,
               f.minutes
        FROM k_status s LEFT JOIN b_freqs f USING (freq) WHERE s.chosen)
) u
WHERE NOT EXISTS (SELECT 1 FROM k_klines k WHERE k.asset_type = u.asset_type AND k.freq = u.freq
                  AND k.symbol = u.symbol AND k.timestamp = u.missing_start)
