SELECT workbook, row_no, timestamp, symbol, fundingrate, reason FROM f_typed
