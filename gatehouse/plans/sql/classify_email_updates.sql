SELECT reply_id,
    CASE WHEN upstream_status IS NULL THEN 'transport_error' WHEN upstream_status = 200 THEN 'updated'
        ELSE 'unexpected_status' END AS outcome,
    if(outcome = 'updated', 200, 500) AS status,
    CASE WHEN status = 500 THEN '' END AS error_message_id,
    CASE outcome
        WHEN 'transport_error' THEN concat('Encountered error while trying to update email: ', transport_error)
        WHEN 'unexpected_status' THEN concat(
            'Received unexpected status ', upstream_status, ' from provider while trying to update email. Body was ',
            masked_body)
    END AS error_message,
    CASE WHEN status = 500 THEN 'Could not update email' END AS error_detail,
    alert, alert IS NOT NULL AS counted_error
FROM (SELECT reply_id FROM provider_replies) JOIN read_replies USING (reply_id)
WHERE operation = 'update_email'
