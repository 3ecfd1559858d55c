SELECT alert, count(*) AS alerts, count(DISTINCT nino) AS people, min(ts) AS first_ts, max(ts) AS last_ts
FROM read_replies WHERE alert IS NOT NULL GROUP BY alert
