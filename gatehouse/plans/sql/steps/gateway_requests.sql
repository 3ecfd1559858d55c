-- Each payload, with the status that sign-in refuses it with, if any, and the reply that decides it.
SELECT payload.request_id, payload.operation, reply.reply_id,
    CASE WHEN sign_ins.request_id IS NULL THEN 401 ELSE sign_ins.refusal END AS refusal
FROM (
    SELECT request_id, ts, operation FROM applications WHERE operation IN ('create', 'update_email')
    UNION SELECT request_id, ts, 'query' FROM account_queries
    UNION SELECT request_id, ts, 'claimant_check' FROM claimant_checks
) AS payload
LEFT JOIN sign_ins ON sign_ins.request_id = payload.request_id
LEFT JOIN provider_replies AS reply
    ON reply.request_id = payload.request_id AND reply.operation = payload.operation
    AND epoch_us(reply.ts) - epoch_us(payload.ts) BETWEEN 0 AND 60000000
QUALIFY row_number() OVER (PARTITION BY payload.request_id, payload.operation ORDER BY reply.ts, reply.reply_id) = 1
