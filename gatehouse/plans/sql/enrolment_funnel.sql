WITH checked AS (
    SELECT nino AS person, min(ts) AS checked_at FROM claimant_checks ANTI JOIN accounts USING (nino)
    WHERE nino IS NOT NULL GROUP BY ALL
), applied AS (
    SELECT *, (SELECT min(ts) FROM accepted WHERE nino = person AND operation = 'create' AND ts >= checked_at)
        AS applied_at FROM checked
), opened AS (
    SELECT *, (
        SELECT min(ts) FROM provider_replies
        WHERE nino = person AND operation = 'create' AND upstream_status = 201 AND ts >= applied_at
    ) AS opened_at FROM applied
), queried AS (
    SELECT *, (
        SELECT min(ts) FROM provider_replies
        WHERE nino = person AND operation = 'query' AND upstream_status = 200 AND ts >= opened_at
    ) AS queried_at FROM opened
)
SELECT checked_at::DATE AS cohort_day, count(*) AS checked, count(applied_at) AS applied, count(opened_at) AS opened,
    count(queried_at) AS queried, avg(epoch_us(opened_at) - epoch_us(checked_at)) / 1000000 AS mean_seconds_to_open
FROM queried GROUP BY ALL
