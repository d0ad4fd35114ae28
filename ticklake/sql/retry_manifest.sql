SELECT url, data_type, attempts, last_status, last_at AS last_requested_at FROM fetch_urls
WHERE last_outcome = 'retryable' AND attempts < 5
