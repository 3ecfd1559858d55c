SELECT nino, (row_number() OVER timeline)::INT AS version, email, ts AS valid_from, lead(ts) OVER timeline AS valid_to,
    request_id
FROM (
    SELECT * FROM (
        SELECT nino, email, opened_at AS ts, NULL::BIGINT AS request_id FROM accounts
        UNION ALL
        SELECT nino, accepted.email, ts, request_id FROM accepted JOIN accounts USING (nino)
        WHERE operation = 'update_email' AND ts >= opened_at
    )
    QUALIFY request_id IS NULL OR email IS DISTINCT
    FROM lag(email) OVER (PARTITION BY nino ORDER BY ts, request_id NULLS FIRST)
)
WINDOW timeline AS (PARTITION BY nino ORDER BY ts, request_id NULLS FIRST)
