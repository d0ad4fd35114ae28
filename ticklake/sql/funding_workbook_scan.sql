SELECT workbook, row_no, time_text, symbol, rate_text FROM f_sheet
