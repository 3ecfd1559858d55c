SELECT request_id, verdict AS first_verdict, nino,
    CASE
        WHEN verdict IN ('no_json', 'decode') THEN 'held'
        WHEN EXISTS (
            SELECT 1 FROM accepted AS later
            WHERE later.nino = reject.nino AND later.operation = reject.operation
                AND (later.ts, later.request_id) > (reject.ts, reject.request_id)
        ) THEN 'superseded'
        ELSE 'released'
    END AS action
FROM screened AS reject WHERE verdict <> 'accepted'
