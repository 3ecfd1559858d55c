SELECT *, requests / (
    SELECT count(*) FROM parsed_applications WHERE doc IS NOT NULL AND sender = system_id AND ts >= first_seen
) AS share_since
FROM (
    SELECT sender AS system_id, path, rule, count(*) AS requests, min(ts) AS first_seen, max(ts) AS last_seen
    FROM validate_structure JOIN parsed_applications USING (request_id)
    GROUP BY ALL
)
