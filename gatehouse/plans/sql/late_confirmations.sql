SELECT request_id, call.operation, call.nino, state, reply.reply_id,
    epoch_us(reply.ts) - epoch_us(coalesce(reply_ts, call.ts + INTERVAL 60 SECOND)) AS late_us
FROM paired_calls AS call JOIN provider_replies AS reply USING (request_id)
WHERE call.operation IN ('create', 'update_email') AND NOT good AND reply.ts >= call.ts
    AND reply.upstream_status = CASE reply.operation WHEN 'create' THEN 201 WHEN 'update_email' THEN 200 END
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reply.ts, reply.reply_id) = 1
