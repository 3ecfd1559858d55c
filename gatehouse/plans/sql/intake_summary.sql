SELECT outcome, status, count(*) AS requests, requests / sum(requests) OVER () AS share
FROM (
    SELECT outcome, status FROM register_accounts
    UNION ALL SELECT verdict, 400 FROM screened WHERE operation = 'create' AND verdict <> 'accepted'
)
GROUP BY outcome, status
