SELECT request_id, '/' AS path, 'type' AS rule FROM parsed_applications WHERE json_type(doc) <> 'OBJECT'
UNION ALL
SELECT request_id, path,
    CASE
        WHEN found IS NULL THEN CASE WHEN required THEN 'required' END
        WHEN found = 'NULL' AND NOT required THEN NULL
        WHEN found <> kind THEN 'type'
        WHEN path = '/dateOfBirth' AND lenient_date IS NULL THEN 'date'
    END AS rule
FROM application_cells
WHERE rule IS NOT NULL
