SELECT request_id, asset_type, symbol,
       CAST(unnest(generate_series(window_start, window_end, INTERVAL 1 DAY)) AS DATE) AS day
FROM req_effective WHERE data_type = 'trades'
