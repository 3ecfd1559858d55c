SELECT log_id, regexp_replace(message, '[A-Za-z]{2}[0-9]{6}[A-Za-z]', '<NINO>', 'g') AS redacted,
    coalesce(len(regexp_extract_all(message, '[A-Za-z]{2}[0-9]{6}[A-Za-z]')), 0)::INT AS hits
FROM service_logs
