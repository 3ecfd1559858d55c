SELECT coalesce(kind, 'all') AS operation, coalesce(code, 'all') AS upstream, count(*) AS replies,
    count(alert) AS errors,
    errors / nullif(replies, 0) AS error_rate
FROM (
    SELECT operation AS kind, coalesce(upstream_status::VARCHAR, 'none') AS code, alert
    FROM read_replies WHERE operation IN ('create', 'update_email', 'query', 'claimant_check')
)
GROUP BY ROLLUP (kind, code)
