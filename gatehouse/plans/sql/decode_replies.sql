SELECT reply_id, result,
    CASE WHEN result = 'ok' AND status = 201 THEN doc ->> '/accountNumber' END AS account_number,
    CASE WHEN result = 'ok' AND status = 400 THEN doc ->> '/error/errorMessageId' END AS error_message_id,
    CASE WHEN result = 'ok' AND status = 400 THEN doc ->> '/error/errorMessage' END AS error_message,
    CASE WHEN result = 'ok' AND status = 400 THEN doc ->> '/error/errorDetail' END AS error_detail,
    CASE WHEN result IN ('unreadable', 'wrong_shape') THEN masked_body END AS quoted_body
FROM provider_replies JOIN (
    SELECT reply_id, doc, masked_body, upstream_status AS status,
        CASE
            WHEN doc IS NULL THEN 'unreadable'
            WHEN status = 201 AND json_type(doc, '/accountNumber') = 'VARCHAR' THEN 'ok'
            WHEN status = 400 AND json_type(doc, '/error') IS NULL THEN 'key_absent'
            WHEN status = 400 AND json_type(doc, '/error/errorMessage') = 'VARCHAR'
                AND json_type(doc, '/error/errorDetail') = 'VARCHAR'
                AND coalesce(json_type(doc, '/error/errorMessageId'), 'NULL') IN ('NULL', 'VARCHAR') THEN 'ok'
            ELSE 'wrong_shape'
        END AS result
    FROM read_replies WHERE upstream_status IN (201, 400)
) USING (reply_id)
