WITH requests AS (SELECT * FROM screened JOIN gateway_requests USING (request_id, operation)
    WHERE operation = 'update_email')
SELECT request_id, coalesce(outcome, 'transport_error') AS outcome, coalesce(status, 500) AS status, email,
    if(outcome IS NULL, 'Encountered error while trying to update email: ', reply.error_message) AS error_message,
    if(outcome IS NULL, 'Could not update email', reply.error_detail) AS error_detail
FROM requests LEFT JOIN (SELECT DISTINCT * FROM classify_email_updates) AS reply USING (reply_id)
WHERE refusal IS NULL AND verdict = 'accepted'
UNION ALL
SELECT request_id, verdict, 400, NULL, error_message, error_detail FROM requests
WHERE refusal IS NULL AND verdict <> 'accepted'
UNION ALL
SELECT request_id, 'refused', refusal, NULL, NULL, NULL FROM requests WHERE refusal IS NOT NULL
