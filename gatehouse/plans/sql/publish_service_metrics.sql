SELECT ts::DATE AS day, operation, count(*) AS replies, count(alert) AS errors,
    (sum(errors) OVER (PARTITION BY operation ORDER BY day))::BIGINT AS errors_to_date,
    count(timer_ns) AS timed, min(timer_ns) AS min_ns, avg(timer_ns) AS mean_ns, max(timer_ns) AS max_ns
FROM read_replies WHERE operation IN ('create', 'update_email', 'query', 'claimant_check')
GROUP BY day, operation
