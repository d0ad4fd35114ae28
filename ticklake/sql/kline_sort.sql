SELECT asset_type, freq, symbol, strftime(timestamp, '%Y-%m') AS month, timestamp,
       CAST(row_number() OVER (PARTITION BY asset_type, freq, symbol, strftime(timestamp, '%Y-%m') ORDER BY timestamp) AS INTEGER) AS seq
FROM k_klines
