SELECT source, source_id, request_id, event.ts,
    concat('For NINO [', nino, '], ', 'for CorrelationId ' || correlation_id || ', ', message) AS entry,
    concat('for CorrelationId ' || correlation_id || ', ', message) AS private_entry
FROM (
    SELECT 'application' AS source, request_id AS source_id, request_id, ts, nino,
        'Trying to create an account' AS message
    FROM accepted WHERE operation = 'create'
    UNION ALL
    SELECT 'reply', reply_id, request_id, ts, nino, operation || coalesce(' returned ' || upstream_status, ' failed')
    FROM read_replies WHERE operation IN ('create', 'update_email')
) AS event
LEFT JOIN sign_ins USING (request_id)
