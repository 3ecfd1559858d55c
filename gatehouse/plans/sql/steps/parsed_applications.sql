-- Distinct applications, with the body as doc if it is standard JSON. DuckDB alone would also take trailing
-- commas and NaN.
SELECT *,
    CASE WHEN json_type(doc, '/nino') = 'VARCHAR' THEN doc ->> '/nino' END AS sent_nino,
    CASE WHEN json_type(doc, '/systemId') = 'VARCHAR' THEN doc ->> '/systemId' ELSE '(unknown)' END AS sender
FROM (
    SELECT DISTINCT *,
        CASE WHEN json_valid(body)
            AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
        THEN body END AS doc
    FROM applications
)
