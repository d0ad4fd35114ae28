SELECT attempt_id, epoch_ms(requested_at) AS requested_ms, make_timestamp(epoch_ms(requested_at) * 1000) AS back
FROM fetch_attempts
