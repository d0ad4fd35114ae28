SELECT url, data_type, attempts, first_at, last_at,
  CASE WHEN any_success THEN 'done' WHEN last_outcome IN ('missing', 'failed') THEN last_outcome
       WHEN attempts >= 5 THEN 'given_up' ELSE 'pending' END AS state
FROM fetch_urls
