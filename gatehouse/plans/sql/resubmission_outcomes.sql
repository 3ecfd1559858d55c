SELECT request_id, person, verdict, fix.id AS fixed_by, epoch_us(fix.ts) - epoch_us(ts) AS wait_us,
    fix.place - place - 1 AS rejections_between
FROM (
    SELECT *, min({place: place, id: request_id, ts: ts}) FILTER (verdict = 'accepted')
        OVER (PARTITION BY person, operation ORDER BY place DESC) AS fix
    FROM (
        SELECT request_id, ts, operation, verdict,
            translate(regexp_replace(sent_nino, '[\x00-\x20]', '', 'g'), 'abcdefghijklmnopqrstuvwxyz',
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                AS person,
            row_number() OVER (PARTITION BY person, operation ORDER BY ts, request_id) AS place
        FROM screened
    )
)
WHERE person <> '' AND verdict <> 'accepted'
