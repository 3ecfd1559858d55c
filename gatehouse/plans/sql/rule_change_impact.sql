SELECT rule_id, path, count(value) AS checked, count(*) FILTER (fails) AS failing,
    count(DISTINCT nino) FILTER (fails) AS failing_people
FROM (
    SELECT rule_id, path, nino, fields[path] AS value,
        length(value) < min_length OR length(value) > max_length OR NOT try(regexp_matches(value, pattern)) AS fails
    FROM proposed_rules LEFT JOIN accepted ON fields[path] IS NOT NULL
)
GROUP BY ALL
