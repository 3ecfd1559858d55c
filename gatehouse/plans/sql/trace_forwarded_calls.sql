SELECT operation, request_id, correlation_id, state
FROM deliver_outbox JOIN (SELECT request_id, correlation_id FROM sign_ins) USING (request_id)
