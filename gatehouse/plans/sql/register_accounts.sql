SELECT request_id, nino, if(winner_id = request_id, 'created', 'conflict') AS outcome,
    if(winner_id = request_id, 201, 409) AS status, existing_account, winner_id
FROM (
    SELECT request_id, nino, account_number AS existing_account,
        CASE WHEN account_number IS NULL THEN first(request_id) OVER (PARTITION BY nino ORDER BY ts, request_id) END
            AS winner_id
    FROM accepted LEFT JOIN accounts USING (nino) WHERE operation = 'create'
)
