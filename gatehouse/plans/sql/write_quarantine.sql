SELECT request_id, operation, if(verdict = 'accepted', 'accepted', 'rejected') AS disposition,
    CASE WHEN verdict = 'accepted' THEN nino END AS nino,
    '{"errorMessageId":"","errorMessage":"' || error_message || '","errorDetail":"' || error_detail || '"}' AS failure,
    CASE WHEN verdict <> 'accepted' THEN body END AS raw_body
FROM screened
