SELECT request_id, verdict, nino, error_message, error_detail FROM applications JOIN screened USING (request_id)
