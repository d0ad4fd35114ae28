SELECT market, archive, line_no, event_time, date, CAST(CAST(event_time AS DATE) - date AS INTEGER) AS days_off
FROM (SELECT 'spot' AS market, archive, line_no, event_time, date FROM spot_scan WHERE reason IS NULL
      UNION ALL
      SELECT 'contract', archive, line_no, event_time, date FROM contract_scan WHERE reason IS NULL)
WHERE CAST(event_time AS DATE) <> date
