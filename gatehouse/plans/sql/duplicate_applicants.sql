WITH people AS (
    SELECT nino, born,
        translate(fields['/contactDetails/postcode'], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS postcode,
        translate(fields['/forename'] || ' ' || fields['/surname'], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz') AS name
    FROM accepted
    QUALIFY row_number() OVER (PARTITION BY nino ORDER BY ts DESC, request_id DESC) = 1
)
SELECT nino_a, nino_b, distance FROM (
    -- DuckDB measures edits in bytes, so each pair's characters are first renumbered into ASCII.
    SELECT a.nino AS nino_a, b.nino AS nino_b,
        list_sort(list_distinct(regexp_extract_all(a.name || b.name, '(?s).'))) AS letters,
        array_to_string(letters, '') AS wide,
        array_to_string(list_transform(letters, lambda letter, i: chr(i::INT)), '') AS narrow,
        levenshtein(translate(a.name, wide, narrow), translate(b.name, wide, narrow))::INT AS distance
    FROM people AS a JOIN people AS b USING (born, postcode)
    WHERE a.nino < b.nino AND postcode <> ''
)
WHERE distance <= 2
