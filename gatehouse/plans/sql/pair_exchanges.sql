SELECT request_id, operation, state, reply_id, upstream_status, epoch_us(reply_ts) - epoch_us(ts) AS wait_us
FROM paired_calls
