SELECT 'spot' AS market, archive, line_no, line, reason FROM spot_scan WHERE reason IS NOT NULL
UNION ALL
SELECT 'contract', archive, line_no, line, reason FROM contract_scan WHERE reason IS NOT NULL
