SELECT nino, operation, last(request_id ORDER BY ts, request_id) AS request_id, count(*) AS failures,
    min(ts) AS failing_since, max(ts) AS last_ts
FROM (
    SELECT * FROM paired_calls WHERE operation IN ('create', 'update_email') AND nino IS NOT NULL
    QUALIFY NOT bool_or(good) OVER (PARTITION BY nino, operation ORDER BY ts DESC, request_id DESC)
)
GROUP BY nino, operation
