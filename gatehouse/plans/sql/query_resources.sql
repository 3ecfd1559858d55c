SELECT DISTINCT request_id, resource,
    if(refusal IS NULL, coalesce(reply.outcome, 'transport_error'), 'refused') AS outcome,
    coalesce(refusal, reply.status, 500) AS status,
    CASE
        WHEN refusal IS NOT NULL THEN NULL
        WHEN reply.outcome = 'passed' THEN reply.body
        ELSE 'Could not retrieve ' || resource || ' due to : '
            || coalesce(error_message, 'Encountered error while trying to query account: ')
    END AS body
FROM account_queries JOIN gateway_requests USING (request_id) LEFT JOIN classify_queries AS reply USING (reply_id)
WHERE operation = 'query'
