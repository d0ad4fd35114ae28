SELECT DISTINCT asset_type, symbol, freq, unit_month, CAST(unit_month AS TIMESTAMP) AS month_start,
       CAST(unit_month + INTERVAL 1 MONTH AS TIMESTAMP) AS next_month_start,
       TIMESTAMP '2024-03-14 12:00:00' >= CAST(unit_month + INTERVAL 1 MONTH AS TIMESTAMP) AS ended
FROM kline_pages
