SELECT request_id, path, nino, lag(request_id) OVER timeline AS previous_id, lag(value) OVER timeline AS old_value,
    value AS new_value
FROM accepted
JOIN (SELECT request_id, parent || '/' || key AS path, fields[path] AS value
    FROM accepted JOIN application_shape ON kind = 'VARCHAR')
    USING (request_id)
WHERE path NOT IN ('/version', '/systemId')
WINDOW timeline AS (PARTITION BY nino, path ORDER BY ts, request_id)
QUALIFY previous_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
