SELECT request_id, path, rule FROM application_violations WHERE verdict = 'contract'
