SELECT nino,
    CASE
        WHEN registered AND openings > 0 THEN 'opened_though_registered'
        WHEN openings > 1 THEN 'opened_twice'
        WHEN NOT registered AND conflicts > 0 AND openings = 0 THEN 'conflict_without_account'
    END AS finding,
    registered, openings, conflicts, account_numbers
FROM (
    SELECT nino, count(accounts.account_number) > 0 AS registered, count(*) FILTER (upstream_status = 201) AS openings,
        count(*) FILTER (upstream_status = 409) AS conflicts,
        len(list_distinct(list(decoded.account_number) || list(accounts.account_number))) AS account_numbers
    FROM read_replies
    LEFT JOIN (SELECT DISTINCT * FROM decode_replies) AS decoded USING (reply_id)
    LEFT JOIN accounts USING (nino)
    WHERE operation = 'create' AND nino IS NOT NULL
    GROUP BY nino
)
WHERE finding IS NOT NULL
