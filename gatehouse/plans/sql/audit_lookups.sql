WITH queries AS (
    SELECT DISTINCT request_id, ts, resource, outcome, body
    FROM query_resources JOIN account_queries USING (request_id, resource) WHERE outcome <> 'refused'
), checks AS (
    SELECT asked.request_id, asked.ts, asked.nino, path, outcome, response_body,
        regexp_replace(if(upstream_status IS NULL, transport_error, response_body), '[A-Za-z]{2}[0-9]{6}[A-Za-z]',
            '<NINO>', 'g') AS cause,
        ', transactionId: ' || sent.transaction_id || ', thresholdAmount: ' || threshold_amount AS tail
    FROM well_formed_checks AS asked JOIN export_claimant_checks AS sent USING (request_id)
    JOIN answer_claimant_checks USING (request_id) JOIN gateway_requests USING (request_id)
    LEFT JOIN read_replies USING (reply_id)
    WHERE gateway_requests.operation = 'claimant_check' AND refusal IS NULL
), entries(operation, request_id, stage, ts, person, message) AS (
    SELECT 'query', request_id, 'sent', ts, '', 'Trying to query account: ' || resource FROM queries
    UNION ALL SELECT 'query', request_id, 'failed', ts, '', body FROM queries WHERE outcome <> 'passed'
    UNION ALL SELECT 'claimant_check', request_id, 'sent', ts, '', 'Trying to query claimant status: ' || path
    FROM checks
    UNION ALL SELECT 'claimant_check', request_id, 'answered', ts, 'For NINO [' || nino || '], ',
        'Claimant check returned 200 with details: ' || response_body || tail
    FROM checks WHERE outcome = 'answered'
    UNION ALL SELECT 'claimant_check', request_id, 'failed', ts, '',
        concat('Could not perform claimant check: ', outcome, ', ', cause, tail)
    FROM checks WHERE outcome <> 'answered'
)
SELECT operation, request_id, stage, ts, person || message AS entry,
    regexp_replace(message, '[A-Za-z]{2}[0-9]{6}[A-Za-z]', '<NINO>', 'g') AS private_entry
FROM entries
