SELECT parent || '/' || key AS path, count(sent) AS sent,
    count(*) FILTER (value IS DISTINCT FROM sent) AS changed, count(*) FILTER (value = '') AS empty,
    count(DISTINCT value) AS distinct_values, min(length(value))::INT AS min_length,
    max(length(value))::INT AS max_length
FROM application_shape AS shape
LEFT JOIN (SELECT * FROM application_cells ANTI JOIN decode_errors USING (request_id)) AS cell
    ON cell.path = parent || '/' || key
WHERE shape.kind = 'VARCHAR' AND key <> 'dateOfBirth'
GROUP BY parent, key
