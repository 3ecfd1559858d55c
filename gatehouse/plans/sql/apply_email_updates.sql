SELECT nino,
    CASE WHEN account_number IS NULL THEN 'no_account' WHEN request_id IS NULL THEN 'untouched' ELSE 'updated' END
        AS result,
    if(result = 'updated', latest.email, accounts.email) AS email, coalesce(total, 0) AS updates, request_id
FROM accounts FULL JOIN (
    SELECT nino, email, request_id, count(*) OVER (PARTITION BY nino) AS total FROM accepted
    WHERE operation = 'update_email'
    QUALIFY row_number() OVER (PARTITION BY nino ORDER BY ts DESC, request_id DESC) = 1
) AS latest USING (nino)
