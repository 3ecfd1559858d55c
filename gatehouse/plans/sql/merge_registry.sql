SELECT present.nino, account_number, opened_at, if(latest.request_id IS NULL, present.email, latest.email) AS email,
    blocked,
    CASE
        WHEN is_new THEN 'inserted'
        WHEN latest.request_id IS NOT NULL AND latest.email IS DISTINCT FROM present.email THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM (
    SELECT *, false AS is_new FROM accounts
    UNION ALL (
        SELECT nino, account_number, ts, email, false, true
        FROM accepted JOIN create_accounts USING (request_id) ANTI JOIN accounts USING (nino)
        WHERE outcome = 'created'
        QUALIFY row_number() OVER (PARTITION BY nino ORDER BY ts, request_id) = 1
    )
) AS present
LEFT JOIN (SELECT accepted.* FROM accepted JOIN update_emails USING (request_id) WHERE outcome = 'updated') AS latest
    ON latest.nino = present.nino AND latest.ts >= opened_at
QUALIFY row_number() OVER (PARTITION BY present.nino ORDER BY latest.ts DESC, latest.request_id DESC) = 1
