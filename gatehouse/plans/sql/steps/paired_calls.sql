SELECT call.*, reply.reply_id, reply.upstream_status, reply.ts AS reply_ts,
    CASE WHEN reply_id IS NULL THEN 'timeout' WHEN upstream_status IS NULL THEN 'transport_error' ELSE 'replied' END
        AS state,
    coalesce(upstream_status < 500, false) AS good
FROM provider_calls AS call
LEFT JOIN provider_replies AS reply
    ON reply.request_id = call.request_id AND epoch_us(reply.ts) - epoch_us(call.ts) BETWEEN 0 AND 60000000
QUALIFY row_number() OVER (PARTITION BY call.request_id ORDER BY reply.ts, reply.reply_id) = 1
