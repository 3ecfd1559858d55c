SELECT request_id, coalesce(request.operation, call.operation) AS operation, coalesce(request.ts, call.ts) AS ts,
    CASE
        WHEN verdict IS NULL THEN 'no_request'
        WHEN call.ts IS NULL THEN CASE WHEN allowed AND verdict = 'accepted' THEN 'not_sent' END
        WHEN allowed IS NOT true THEN 'sent_though_refused'
        WHEN verdict <> 'accepted' THEN 'sent_though_rejected'
    END AS finding,
    verdict
FROM (
    SELECT * FROM screened LEFT JOIN (SELECT DISTINCT * FROM classify_access) USING (request_id)
    WHERE operation IN ('create', 'update_email')
) AS request
FULL JOIN (SELECT DISTINCT * FROM provider_calls WHERE operation IN ('create', 'update_email')) AS call
    USING (request_id)
WHERE finding IS NOT NULL
