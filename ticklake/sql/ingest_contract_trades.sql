SELECT s.symbol, s.date, s.line_no, s.timestamp, s.line_symbol, s.side, s.size, s.price, s.tick_direction,
       s.trd_match_id, s.gross_value, s.home_notional, s.foreign_notional, s.event_time
FROM contract_scan s
WHERE s.reason IS NULL AND s.archive IN (SELECT archive FROM contract_first)
  AND NOT EXISTS (SELECT 1 FROM lake_inv l WHERE l.asset_type = 'contract' AND l.data_type = 'trades' AND l.length > 0
                  AND l.symbol = s.symbol AND l.period_start = s.date)
