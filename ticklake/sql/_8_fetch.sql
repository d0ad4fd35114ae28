-- Fetch attempts with the dataset their URL asks for and their outcome, and per-URL summaries.
fetch_classified AS (
  SELECT *, CASE WHEN http_status IS NULL THEN 'retryable' WHEN http_status = 200 THEN 'success'
                 WHEN http_status = 404 AND data_type = 'trades' THEN 'missing'
                 WHEN http_status IN (408, 429, 500, 502, 503, 504) THEN 'retryable' ELSE 'failed' END AS outcome
  FROM (SELECT *, CASE WHEN contains(p, '/v5/market/kline') THEN 'klines'
                       WHEN contains(p, 'funding-rate-list-export') THEN 'fundingrate'
                       WHEN suffix(p, '.csv.gz') THEN 'trades' ELSE 'unknown' END AS data_type
        FROM (SELECT *, regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS p FROM fetch_attempts))
),
fetch_urls AS (
  SELECT url, any_value(data_type) AS data_type, count(*) AS attempts, min(requested_at) AS first_at,
         max(requested_at) AS last_at, bool_or(outcome = 'success') AS any_success,
         arg_max({'o': outcome}, (requested_at, attempt_id)).o AS last_outcome,
         arg_max({'s': http_status}, (requested_at, attempt_id)).s AS last_status
  FROM fetch_classified GROUP BY url
)
