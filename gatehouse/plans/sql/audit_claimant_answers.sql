SELECT provider_answer, snapshot_answer, provider_answer = snapshot_answer AS agree, count(*) AS checks,
    count(DISTINCT nino) AS people
FROM (
    SELECT claimant_checks.nino,
        coalesce(live.claimant, '-') || '/' || coalesce(live.within_threshold, '-') AS provider_answer,
        stored.claimant || '/' || coalesce(stored.within_threshold, '-') AS snapshot_answer
    FROM claimant_checks
    JOIN check_claimants AS stored USING (request_id)
    JOIN read_replies AS reply USING (request_id)
    JOIN classify_claimant_checks AS live USING (reply_id)
    WHERE outcome = 'answered'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reply.ts, reply_id) = 1
)
GROUP BY ALL
