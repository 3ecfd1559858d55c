SELECT accepted.request_id, accepted.nino, reply_id, claimant, within_threshold,
    epoch_us(accepted.ts) - epoch_us(answer.ts) AS age_us
FROM accepted
LEFT JOIN (SELECT * FROM read_replies JOIN classify_claimant_checks USING (reply_id) WHERE outcome = 'answered')
    AS answer
    ON answer.nino = accepted.nino AND answer.ts <= accepted.ts
WHERE accepted.operation = 'create'
QUALIFY row_number() OVER (PARTITION BY accepted.request_id ORDER BY answer.ts DESC, reply_id DESC) = 1
