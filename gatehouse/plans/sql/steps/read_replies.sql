-- Distinct replies, with the body as doc if it is standard JSON, and the alert that each raises.
SELECT DISTINCT *,
    CASE WHEN json_valid(response_body)
        AND NOT regexp_matches(regexp_replace(response_body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
    THEN response_body END AS doc,
    regexp_replace(response_body, '[A-Za-z]{2}[0-9]{6}[A-Za-z]', '<NINO>', 'g') AS masked_body,
    CASE WHEN elapsed_ns >= 0 THEN elapsed_ns END AS timer_ns,
    CASE WHEN operation = 'claimant_check' THEN 'claimant' ELSE 'account' END AS provider,
    coalesce(upstream_status >= 500, true) AS failed,
    CASE operation
        WHEN 'create' THEN CASE
            WHEN upstream_status IS NULL THEN 'create_call'
                WHEN upstream_status NOT IN (201, 409) THEN 'create_status' END
        WHEN 'update_email' THEN CASE
            WHEN upstream_status IS NULL THEN 'update_call' WHEN upstream_status <> 200 THEN 'update_status' END
        WHEN 'query' THEN CASE WHEN upstream_status IS NULL THEN 'query_call' END
        WHEN 'claimant_check' THEN CASE
            WHEN upstream_status IS NULL OR (upstream_status = 200 AND doc IS NULL) THEN 'claimant_call'
            WHEN upstream_status <> 200 THEN 'claimant_status' END
    END AS alert
FROM provider_replies
