SELECT archive, line_no, symbol, date, timestamp, line_symbol, side, size, price, tick_direction, trd_match_id,
       gross_value, home_notional, foreign_notional, reason
FROM contract_scan
