SELECT verdict, path, rule, count(*) AS requests, count(*) FILTER (alone) AS sole_cause, min(ts) AS first_ts,
    max(ts) AS last_ts
FROM (SELECT *, count(*) OVER (PARTITION BY request_id) = 1 AS alone FROM application_violations)
JOIN parsed_applications USING (request_id)
GROUP BY ALL
