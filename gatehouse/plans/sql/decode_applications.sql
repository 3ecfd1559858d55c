SELECT request_id,
    CASE WHEN verdict IN ('no_json', 'decode') THEN verdict ELSE 'decoded' END AS result,
    errors,
    CASE WHEN result = 'decoded' THEN sent_nino END AS nino,
    CASE WHEN result = 'decoded' THEN surnames.sent END AS surname,
    born AS date_of_birth
FROM applications
JOIN screened USING (request_id)
LEFT JOIN (SELECT request_id, sent FROM application_cells WHERE path = '/surname') AS surnames USING (request_id)
LEFT JOIN (
    SELECT request_id, string_agg(path || ':' || rule, ',' ORDER BY path || ':' || rule) AS errors FROM decode_errors
    GROUP BY ALL
) USING (request_id)
