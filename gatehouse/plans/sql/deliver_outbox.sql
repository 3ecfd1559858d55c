WITH outbox AS (
    SELECT operation, request_id, ts, nino FROM accepted WHERE operation IN ('create', 'update_email')
    UNION SELECT 'query', request_id, ts, params['nino'][1] FROM account_queries
    UNION SELECT 'claimant_check', request_id, ts, nino FROM well_formed_checks
)
SELECT outbox.operation, outbox.request_id, outbox.nino,
    CASE WHEN outbox.operation IN ('create', 'update_email') THEN row_number() OVER (
        PARTITION BY outbox.operation IN ('create', 'update_email'), outbox.nino ORDER BY outbox.ts, outbox.request_id
    ) END AS turn,
    1::BIGINT AS sends,
    CASE WHEN reply_id IS NULL THEN 'timeout' WHEN upstream_status IS NULL THEN 'transport_error' ELSE 'replied' END
        AS state,
    upstream_status, response_body, transport_error
FROM outbox JOIN gateway_requests USING (operation, request_id) LEFT JOIN read_replies USING (reply_id)
WHERE refusal IS NULL
