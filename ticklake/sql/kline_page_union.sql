SELECT fetch_id, page_no, pos, row_number() OVER (PARTITION BY fetch_id ORDER BY page_no, pos) AS seq, start_time FROM k_scan
