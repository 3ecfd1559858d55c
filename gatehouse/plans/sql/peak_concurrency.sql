SELECT instant::DATE AS day, operation, count(*) AS calls, max(in_flight)::BIGINT AS peak,
    first(instant ORDER BY in_flight DESC, instant) AS peak_at
FROM (
    SELECT *, sum(step) OVER (PARTITION BY operation ORDER BY instant) AS in_flight
    FROM (
        SELECT operation, ts AS instant, 1 AS step FROM paired_calls
        UNION ALL SELECT operation, coalesce(reply_ts, ts + INTERVAL 60 SECOND), -1 FROM paired_calls
    )
)
WHERE step = 1
GROUP BY ALL
