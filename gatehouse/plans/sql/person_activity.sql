SELECT nino, count(*) FILTER (source = 'application') AS applications, count(*) FILTER (source = 'query') AS queries,
    count(*) FILTER (source = 'check') AS checks, count(*) FILTER (source = 'log') AS log_lines,
    min(ts) AS first_ts, max(ts) AS last_ts, nino IN (SELECT nino FROM accounts) AS registered
FROM (
    SELECT DISTINCT source, request_id, ts, upper(regexp_replace(typed, '[\x00-\x20]', '', 'g')) AS nino
    FROM (
        SELECT 'application' AS source, request_id, ts, sent_nino AS typed FROM parsed_applications
        UNION ALL SELECT 'query', request_id, ts, unnest(params['nino']) FROM account_queries
        UNION ALL SELECT 'check', request_id, ts, nino FROM claimant_checks
        UNION ALL SELECT 'log', log_id, ts, unnest(regexp_extract_all(message, '[A-Za-z]{2}[0-9]{6}[A-Za-z]'))
        FROM service_logs
    )
    WHERE regexp_full_match(regexp_replace(typed, '[\x00-\x20]', '', 'g'), '[A-Za-z]{2}[0-9]{6}[A-Za-z]')
)
GROUP BY nino
