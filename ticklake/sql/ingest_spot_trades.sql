SELECT s.symbol, s.date, s.line_no, s.id, s.timestamp, s.price, s.volume, s.side, s.event_time FROM spot_scan s
WHERE s.reason IS NULL AND s.archive IN (SELECT archive FROM spot_first)
  AND NOT EXISTS (SELECT 1 FROM lake_inv l WHERE l.asset_type = 'spot' AND l.data_type = 'trades' AND l.length > 0
                  AND l.symbol = s.symbol AND l.period_start = s.date)
