SELECT reply_id,
    CASE WHEN upstream_status IS NULL THEN 'transport_error' WHEN upstream_status IN (200, 400) THEN 'passed'
        ELSE 'unexpected_status' END AS outcome,
    if(outcome = 'passed', upstream_status, 500) AS status,
    CASE WHEN outcome = 'passed' THEN response_body END AS body,
    CASE outcome
        WHEN 'transport_error' THEN concat('Encountered error while trying to query account: ', transport_error)
        WHEN 'unexpected_status' THEN concat(
            'Received unexpected status ', upstream_status, ' from provider while trying to query account. Body was ',
            masked_body)
    END AS error_message,
    alert, alert IS NOT NULL AS counted_error
FROM (SELECT reply_id FROM provider_replies) JOIN read_replies USING (reply_id)
WHERE operation = 'query'
