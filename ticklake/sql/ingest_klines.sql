SELECT * FROM k_klines
