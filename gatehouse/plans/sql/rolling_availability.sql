SELECT operation, hour_start, count(request_id) AS calls, count(*) FILTER (is_good) AS good,
    (sum(calls) OVER trailing_day)::BIGINT AS calls_24h,
    sum(good) OVER trailing_day / nullif(calls_24h, 0) AS availability_24h
FROM (
    SELECT operation, unnest((
        SELECT generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR) FROM provider_calls
    )) AS hour_start
    FROM (SELECT DISTINCT operation FROM provider_calls)
)
LEFT JOIN (SELECT operation, date_trunc('hour', ts) AS hour_start, request_id, good AS is_good FROM paired_calls)
    USING (operation, hour_start)
GROUP BY operation, hour_start
WINDOW trailing_day AS (PARTITION BY operation ORDER BY hour_start ROWS 23 PRECEDING)
