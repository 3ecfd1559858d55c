SELECT request_id, sent AS raw_date,
    CASE WHEN lenient_date IS NULL THEN 'invalid' WHEN real_date IS NULL THEN 'clamped' ELSE 'exact' END AS state,
    lenient_date, CASE WHEN state = 'exact' THEN real_date END AS strict_date
FROM applications JOIN application_cells USING (request_id)
WHERE path = '/dateOfBirth' AND sent IS NOT NULL
