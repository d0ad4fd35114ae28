SELECT export_symbol, timestamp, symbol, fundingrate FROM f_rows
