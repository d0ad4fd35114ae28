SELECT symbol, date, line_no, id, timestamp, price, volume, side FROM spot_scan
WHERE reason IS NULL AND archive IN (SELECT archive FROM spot_first)
