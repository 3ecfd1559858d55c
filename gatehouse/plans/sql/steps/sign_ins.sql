-- Distinct access log rows, with the status of a refusal and the correlation id.
SELECT DISTINCT request_id, ts, method, path, caller,
    CASE
        WHEN auth_reason IS NULL AND auth_provider IN ('GovernmentGateway', 'PrivilegedApplication') THEN NULL
        WHEN auth_reason IN ('BearerTokenExpired', 'MissingBearerToken', 'InvalidBearerToken',
            'SessionRecordNotFound') THEN 401
        WHEN auth_reason IS NULL OR auth_reason IN (
            'InsufficientConfidenceLevel', 'InsufficientEnrolments', 'UnsupportedAffinityGroup',
            'UnsupportedCredentialRole', 'UnsupportedAuthProvider', 'IncorrectCredentialStrength') THEN 403
        ELSE 500
    END AS refusal,
    list_filter(headers, lambda header: header.name = 'X-Correlation-ID')[1].value AS correlation_id
FROM access_log
