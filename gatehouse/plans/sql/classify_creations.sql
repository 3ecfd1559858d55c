SELECT classified.* FROM provider_replies JOIN (
    SELECT reply_id,
        CASE
            WHEN upstream_status IS NULL THEN 'transport_error'
            WHEN upstream_status = 201 THEN if(result = 'ok', 'created', 'missing_account_number')
            WHEN upstream_status = 400 THEN if(result = 'ok', 'rejected', 'bad_request')
            WHEN upstream_status = 409 THEN 'conflict'
            ELSE 'unexpected_status'
        END AS outcome,
        CASE outcome WHEN 'created' THEN 201 WHEN 'conflict' THEN 409 ELSE 500 END AS status,
        account_number,
        if(outcome IN ('bad_request', 'unexpected_status'), '', decoded.error_message_id) AS error_message_id,
        CASE outcome
            WHEN 'transport_error' THEN 'Encountered error while trying to create account'
            WHEN 'missing_account_number' THEN 'account created but no account number was returned'
            WHEN 'bad_request' THEN 'Bad request'
            WHEN 'unexpected_status' THEN 'Server error'
            ELSE decoded.error_message
        END AS error_message,
        CASE
            WHEN outcome = 'transport_error' THEN transport_error
            WHEN outcome = 'rejected' THEN decoded.error_detail
            WHEN status = 500 THEN ''
        END AS error_detail,
        alert, alert IS NOT NULL AS counted_error
    FROM read_replies LEFT JOIN (SELECT DISTINCT * FROM decode_replies) AS decoded USING (reply_id)
    WHERE operation = 'create'
) AS classified USING (reply_id)
