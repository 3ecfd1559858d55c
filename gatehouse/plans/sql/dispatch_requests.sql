SELECT request_id, endpoint, if(endpoint = 'none', 'not_found', coalesce(outcome, 'payload_lost')) AS outcome,
    if(endpoint = 'none', 404, status) AS status
FROM (
    SELECT request_id,
        CASE
            WHEN method = 'POST' AND path = '/create-account' THEN 'create'
            WHEN method = 'PUT' AND path = '/update-email' THEN 'update_email'
            WHEN method = 'GET' AND path LIKE '/account-services/_%' THEN 'query'
            WHEN method = 'GET' AND path = '/claimant-check' THEN 'claimant_check'
            ELSE 'none'
        END AS endpoint
    FROM sign_ins
)
LEFT JOIN (
    SELECT request_id, 'create' AS endpoint, outcome, status FROM create_accounts
    UNION ALL SELECT request_id, 'update_email', outcome, status FROM update_emails
    UNION ALL SELECT request_id, 'query', outcome, status FROM query_resources
    UNION ALL SELECT request_id, 'claimant_check', outcome, status FROM answer_claimant_checks
) USING (request_id, endpoint)
