SELECT first(request_id ORDER BY ts, request_id) AS first_request_id, nino, operation, min(ts) AS started_at,
    max(ts) AS ended_at, count(*) AS calls
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY nino, operation ORDER BY ts, request_id) AS burst
    FROM (
        SELECT *, ts > lag(ts) OVER (PARTITION BY nino, operation ORDER BY ts, request_id) + INTERVAL 5 MINUTE
            AS after_gap
        FROM (SELECT DISTINCT * FROM provider_calls WHERE nino IS NOT NULL)
    )
)
GROUP BY nino, operation, burst
HAVING calls >= 3
