-- Distinct applications with their verdict and, where they decode, a map of their normalised fields.
SELECT request_id, ts, logged_at, operation, body, sent_nino, sender, fields, born, fields['/nino'] AS nino,
    fields['/contactDetails/email'] AS email,
    CASE
        WHEN doc IS NULL THEN 'no_json'
        WHEN stage IS NOT NULL THEN stage
        WHEN born > ts::DATE THEN 'dob_future'
        WHEN year(born) < 1800 THEN 'dob_too_early'
        ELSE 'accepted'
    END AS verdict,
    CASE verdict
        WHEN 'accepted' THEN NULL
        WHEN 'no_json' THEN 'No JSON found in request'
        WHEN 'decode' THEN 'Could not parse JSON in request'
        ELSE 'Invalid data found in request'
    END AS error_message,
    CASE verdict
        WHEN 'no_json' THEN 'JSON body required'
        WHEN 'dob_future' THEN 'Date of birth in the future'
        WHEN 'dob_too_early' THEN 'Date of birth before 1800'
        ELSE faults
    END AS error_detail
FROM parsed_applications
LEFT JOIN (
    SELECT request_id, map_from_entries(list((path, value))) AS fields, max(lenient_date) AS born
    FROM application_cells ANTI JOIN decode_errors USING (request_id)
    GROUP BY request_id
) USING (request_id)
LEFT JOIN (
    SELECT request_id, verdict AS stage, string_agg(path || ': [' || rules || ']', '; ' ORDER BY path) AS faults
    FROM (SELECT request_id, verdict, path, string_agg(rule, ',' ORDER BY rule) AS rules FROM application_violations
        GROUP BY ALL)
    GROUP BY ALL
) USING (request_id)
