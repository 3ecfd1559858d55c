WITH requests AS (
    SELECT *, request_id IN (SELECT request_id FROM well_formed_checks) AS sound FROM gateway_requests
    WHERE operation = 'claimant_check'
)
SELECT DISTINCT request_id, coalesce(outcome, 'transport_error') AS outcome, coalesce(status, 500) AS status, claimant,
    within_threshold
FROM requests LEFT JOIN classify_claimant_checks USING (reply_id) WHERE sound AND refusal IS NULL
UNION ALL
SELECT request_id, 'refused', refusal, NULL, NULL FROM requests WHERE sound AND refusal IS NOT NULL
UNION ALL
SELECT request_id, 'invalid', 400, NULL, NULL FROM requests WHERE NOT sound
