-- What each application holds at each declared key of the objects it has.
SELECT request_id, parent || '/' || key AS path, json_type(doc, path) AS found,
    CASE WHEN found = 'VARCHAR' THEN json_extract_string(doc, path) END AS sent,
    regexp_replace(
        regexp_replace(regexp_replace(sent, '[\t\n\r]', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
        '[ \x0B\x0C]{2,}', ' ', 'g') AS cleaned,
    replace(cleaned, ' ', '') AS compacted,
    regexp_replace(compacted, '-[A-Za-z]+$', '') AS country,
    CASE WHEN cleansing = 'date' AND regexp_full_match(sent, '[0-9]{4}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])')
        THEN make_date(sent[1:4]::INT, sent[5:6]::INT, 1) END AS month_start,
    month_start + (try_cast(sent[7:8] AS INT) - 1) AS counted_day,
    CASE WHEN year(month_start) > 0 THEN least(counted_day, last_day(month_start)) END AS lenient_date,
    CASE WHEN counted_day <= last_day(month_start) THEN counted_day END AS real_date,
    CASE cleansing
        WHEN 'clean' THEN cleaned
        WHEN 'compact' THEN compacted
        WHEN 'country' THEN CASE WHEN lower(country) <> 'other' THEN country END
        WHEN 'pairs' THEN rtrim(regexp_replace(translate(compacted, '-_', ''), '(..)', '\1-', 'gs'), '-')
        WHEN 'date' THEN replace(lenient_date::VARCHAR, '-', '')
        ELSE sent
    END AS value,
    kind, required, min_length, max_length
FROM parsed_applications
JOIN application_shape ON CASE WHEN parent = '' THEN json_type(doc) ELSE json_type(doc, parent) END = 'OBJECT'
