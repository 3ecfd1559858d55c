SELECT request_id, correlation_id FROM access_log JOIN sign_ins USING (request_id)
