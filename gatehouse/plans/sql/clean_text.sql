SELECT log_id,
    regexp_replace(
        regexp_replace(regexp_replace(message, '[\t\n\r]', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
        '[ \x0B\x0C]{2,}', ' ', 'g') AS cleaned,
    coalesce(cleaned <> message, false) AS changed
FROM service_logs
