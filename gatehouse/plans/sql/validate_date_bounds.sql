SELECT request_id,
    CASE
        WHEN found IS NULL THEN 'missing'
        WHEN sent IS NULL THEN 'not_string'
        WHEN real_date IS NULL THEN 'unparseable'
        WHEN real_date > applications.ts::DATE THEN 'future'
        WHEN real_date < DATE '1800-01-01' THEN 'too_early'
        ELSE 'ok'
    END AS result
FROM applications
JOIN parsed_applications USING (request_id)
LEFT JOIN (SELECT * FROM application_cells WHERE path = '/dateOfBirth') USING (request_id)
WHERE doc IS NOT NULL
