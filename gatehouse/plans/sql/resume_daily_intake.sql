SELECT batch_day, count(*) AS requests, count(*) FILTER (verdict <> 'accepted') AS rejected,
    count(*) FILTER (verdict = 'accepted' AND place = 1 AND account_number IS NULL) AS created,
    requests - rejected - created AS conflicts, count(*) FILTER (ts::DATE < batch_day) AS late,
    ((SELECT count(*) FROM accounts) + sum(created) OVER (ORDER BY batch_day))::BIGINT AS registry_size
FROM (
    SELECT *, logged_at::DATE AS batch_day,
        row_number() OVER (PARTITION BY nino, verdict ORDER BY batch_day, ts, request_id) AS place
    FROM screened LEFT JOIN accounts USING (nino) WHERE operation = 'create'
)
GROUP BY batch_day
