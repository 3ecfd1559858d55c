SELECT request_id, refusal IS NULL AS allowed, refusal AS status FROM access_log JOIN sign_ins USING (request_id)
