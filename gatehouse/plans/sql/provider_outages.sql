SELECT provider, min(slot) AS started_at, max(slot) + INTERVAL 5 MINUTE AS ended_at, count(*) AS replies,
    count(*) FILTER (failed) AS failures, count(DISTINCT nino) FILTER (failed) AS people
FROM (
    SELECT *, max(slot) FILTER (healthy) OVER (PARTITION BY provider ORDER BY slot) AS last_healthy
    FROM (
        SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS slot,
            avg(failed::INT) OVER (PARTITION BY provider, slot) < 0.5 AS healthy
        FROM read_replies
    )
)
WHERE NOT healthy
GROUP BY provider, last_healthy
HAVING failures >= 3
