SELECT market, symbol, trade_id, count(*) AS n_copies, count(DISTINCT archive) AS n_archives,
       count(DISTINCT content) = 1 AS same_content
FROM (SELECT 'spot' AS market, symbol, CAST(id AS VARCHAR) AS trade_id, archive,
             CAST(row(id, timestamp, price, volume, side) AS VARCHAR) AS content FROM spot_scan WHERE reason IS NULL
      UNION ALL
      SELECT 'contract', symbol, trd_match_id, archive,
             CAST(row(timestamp, line_symbol, side, size, price, tick_direction, trd_match_id, gross_value, home_notional,
                 foreign_notional) AS VARCHAR) FROM contract_scan WHERE reason IS NULL)
GROUP BY market, symbol, trade_id HAVING count(*) > 1
