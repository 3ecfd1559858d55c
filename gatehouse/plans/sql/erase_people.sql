WITH listed AS (
    SELECT nino FROM person_activity WHERE last_ts < TIMESTAMPTZ '2025-02-10 00:00:00+00'
), texts AS (
    SELECT 'request' AS kind, request_id AS id, body AS text FROM applications
    UNION ALL SELECT 'request', request_id, response_body FROM provider_replies
    UNION ALL SELECT 'request', request_id, transport_error FROM provider_replies
    UNION ALL SELECT 'line', log_id, message FROM service_logs
), mentions AS (
    SELECT kind, id, unnest(regexp_extract_all(text, '[A-Za-z]{2}[0-9]{6}[A-Za-z]')) AS typed FROM texts
    UNION ALL SELECT 'request', request_id, sent_nino FROM parsed_applications
    UNION ALL SELECT 'request', request_id, unnest(params['nino']) FROM account_queries
    UNION ALL SELECT 'request', request_id, nino FROM claimant_checks
    UNION ALL SELECT 'request', request_id, nino FROM provider_calls
    UNION ALL SELECT 'request', request_id, nino FROM provider_replies
), erased AS (
    SELECT DISTINCT kind, id, true AS gone FROM mentions
    WHERE regexp_full_match(regexp_replace(typed, '[\x00-\x20]', '', 'g'), '[A-Za-z]{2}[0-9]{6}[A-Za-z]')
        AND upper(regexp_replace(typed, '[\x00-\x20]', '', 'g')) IN (SELECT nino FROM listed)
), logged AS (
    SELECT 'access_log' AS log_name, 'request' AS kind, request_id AS id, ts FROM access_log
    UNION ALL SELECT 'applications', 'request', request_id, ts FROM applications
    UNION ALL SELECT 'account_queries', 'request', request_id, ts FROM account_queries
    UNION ALL SELECT 'claimant_checks', 'request', request_id, ts FROM claimant_checks
    UNION ALL SELECT 'provider_calls', 'request', request_id, ts FROM provider_calls
    UNION ALL SELECT 'provider_replies', 'request', request_id, ts FROM provider_replies
    UNION ALL SELECT 'service_logs', 'line', log_id, ts FROM service_logs
)
SELECT log_name, make_timestamp(epoch_us(ts))::DATE AS day, count(*) AS rows_in, count(gone) AS rows_erased,
    count(*) - count(gone) AS rows_kept
FROM logged LEFT JOIN erased USING (kind, id)
GROUP BY ALL
