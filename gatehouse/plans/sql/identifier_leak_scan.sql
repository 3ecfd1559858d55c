SELECT source, kind, count(text) AS scanned, count(*) FILTER (hits > 0) AS affected,
    coalesce(sum(hits), 0)::BIGINT AS matches
FROM (
    SELECT source, text, unnest(['nino', 'split_nino', 'email']) AS kind, unnest([
        len(regexp_extract_all(text, '[A-Za-z]{2}[0-9]{6}[A-Za-z]')),
        len(regexp_extract_all(text, '[A-Za-z]{2}[ -][0-9]{2}[ -][0-9]{2}[ -][0-9]{2}[ -][A-Za-z]')),
        len(regexp_extract_all(text, '[A-Za-z0-9._+-]+@[A-Za-z0-9.-]+'))
    ]) AS hits
    FROM (VALUES ('message'), ('response_body'), ('transport_error')) AS sources(source)
    LEFT JOIN (
        SELECT 'message' AS source, log_id, message AS text FROM service_logs
        UNION SELECT 'response_body', reply_id, response_body FROM provider_replies
        UNION SELECT 'transport_error', reply_id, transport_error FROM provider_replies
    ) USING (source)
)
GROUP BY ALL
