WITH daily AS (
    SELECT ts::DATE AS day, sender AS system_id, count(*) AS requests,
        count(*) FILTER (verdict <> 'accepted') AS rejected
    FROM screened GROUP BY ALL
)
SELECT *, rejected / requests AS rate, (
    SELECT sum(rejected) / sum(requests) FROM daily AS earlier
    WHERE earlier.system_id = daily.system_id AND daily.day - earlier.day BETWEEN 1 AND 7
) AS prior_rate
FROM daily
