-- Lake listing parsed into units.
lake_inv AS (
  SELECT path,
    CASE WHEN t THEN regexp_extract(path, tp, 1) WHEN k THEN regexp_extract(path, kp, 1) WHEN f THEN 'contract' END AS asset_type,
    CASE WHEN t THEN 'trades' WHEN k THEN 'klines' WHEN f THEN 'fundingrate' END AS data_type,
    CASE WHEN t THEN regexp_extract(path, tp, 3) WHEN k THEN regexp_extract(path, kp, 3)
         WHEN f THEN CASE WHEN contains(fname, '_') THEN regexp_extract(fname, '^(.*)_[^_]*$', 1) ELSE fname END END AS symbol,
    CASE WHEN k THEN regexp_extract(path, kp, 2) END AS freq,
    CASE WHEN t THEN try_strptime(regexp_extract(path, tp, 2), '%Y-%m-%d')::DATE
         WHEN k THEN try_strptime(regexp_extract(path, kp, 4) || '-01', '%Y-%m-%d')::DATE END AS period_start,
    length, modified_at
  FROM (
    SELECT *, regexp_matches(path, tp) AND regexp_extract(path, tp, 2) = regexp_extract(path, tp, 4) AS t,
           regexp_matches(path, kp) AS k, regexp_matches(path, fp) AS f, regexp_extract(path, fp, 1) AS fname
    FROM (SELECT *,
      '^/lake/data/(spot|contract)/trades/([0-9]{4}-[0-9]{2}-[0-9]{2})/([^/._][^/]*?)_?([0-9]{4}-[0-9]{2}-[0-9]{2})\.parquet$' AS tp,
      '^/lake/data/(spot|contract)/klines/([^/._][^/]*)/([^/._][^/]*)_kline_([0-9]{4}-[0-9]{2})\.parquet$' AS kp,
      '^/lake/data/contract/funding_rates/([^/._][^/]*)\.parquet$' AS fp
      FROM lake_files))
  WHERE (t OR k OR f) AND (f OR period_start IS NOT NULL)
)
