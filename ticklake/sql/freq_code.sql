SELECT request_id, freq,
  CASE freq WHEN '1m' THEN '1' WHEN '5m' THEN '5' WHEN '15m' THEN '15' WHEN '30m' THEN '30' WHEN '60m' THEN '60'
            WHEN '2h' THEN '120' WHEN '4h' THEN '240' WHEN '6h' THEN '360' WHEN '12h' THEN '720'
            WHEN '1d' THEN 'D' WHEN '1w' THEN 'W' WHEN '1M' THEN 'M' END AS interval_code
FROM download_requests
