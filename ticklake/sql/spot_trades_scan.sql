SELECT archive, line_no, symbol, date, id, timestamp, price, volume, side, reason FROM spot_scan
