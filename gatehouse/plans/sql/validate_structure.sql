SELECT request_id, '/' AS path, 'type' AS rule FROM parsed_applications WHERE json_type(doc) <> 'OBJECT'
UNION
SELECT request_id, path, 'required' FROM application_cells WHERE required AND found IS NULL
UNION
SELECT request_id, path, 'type' FROM application_cells WHERE found <> kind
UNION
SELECT request_id, parent || '/' || key, 'additionalProperties'
FROM (
    SELECT request_id, '' AS parent, unnest(json_keys(doc)) AS key FROM parsed_applications
    UNION ALL SELECT request_id, '/contactDetails', unnest(json_keys(doc, '/contactDetails')) FROM parsed_applications
    UNION ALL SELECT request_id, '/nbaDetails', unnest(json_keys(doc, '/nbaDetails')) FROM parsed_applications
) ANTI JOIN application_shape USING (parent, key)
