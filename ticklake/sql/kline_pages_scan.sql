SELECT * FROM k_scan
