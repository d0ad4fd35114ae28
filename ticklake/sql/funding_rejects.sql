SELECT workbook, row_no, time_text, rate_text, reason FROM f_typed WHERE reason IS NOT NULL
