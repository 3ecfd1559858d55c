WITH breaches AS (
    SELECT * FROM broken_limits WHERE path NOT IN ('/version', '/contactDetails/address5')
    UNION ALL SELECT request_id, '/contactDetails/email', 'required' FROM screened WHERE email IS NULL
    UNION ALL SELECT request_id, '/contactDetails/address5', 'additionalProperties' FROM screened
    WHERE fields['/contactDetails/address5'] IS NOT NULL
), revised_faults AS (
    SELECT request_id, string_agg(path || ': [' || rules || ']', '; ' ORDER BY path) AS faults
    FROM (SELECT request_id, path, string_agg(rule, ',' ORDER BY rule) AS rules FROM breaches GROUP BY ALL) GROUP BY ALL
), judged AS (
    SELECT setting, request_id, operation, ts, nino, reply_id, refusal,
        CASE
            WHEN refusal IS NOT NULL THEN ['refused', NULL]
            WHEN verdict IN ('no_json', 'decode') THEN [verdict, error_detail]
            WHEN setting = 'off' THEN NULL
            WHEN faults IS NOT NULL THEN ['contract', faults]
            WHEN born > ts::DATE THEN ['dob_future', 'Date of birth in the future']
            WHEN year(born) < 1800 THEN ['dob_too_early', 'Date of birth before 1800']
        END AS stop
    FROM (SELECT *, unnest(['off', 'revised']) AS setting FROM screened)
    JOIN gateway_requests USING (request_id, operation) LEFT JOIN revised_faults USING (request_id)
    WHERE operation IN ('create', 'update_email')
), responses AS (
    SELECT setting, request_id, ts, nino, stop IS NULL AS in_outbox,
        coalesce(stop[1], reply.outcome, 'transport_error') AS outcome,
        if(in_outbox, coalesce(reply.status, 500), coalesce(refusal, 400)) AS status,
        CASE
            WHEN NOT in_outbox THEN stop[2]
            WHEN reply.outcome IS NULL AND operation = 'update_email' THEN 'Could not update email'
            ELSE reply.error_detail
        END AS error_detail
    FROM judged LEFT JOIN (
        SELECT reply_id, outcome, status, error_detail FROM classify_creations
        UNION SELECT reply_id, outcome, status, error_detail FROM classify_email_updates
    ) AS reply USING (reply_id)
), inserts AS (
    SELECT setting, request_id, nino, ts FROM responses ANTI JOIN accounts USING (nino) WHERE outcome = 'created'
    QUALIFY row_number() OVER (PARTITION BY setting, nino ORDER BY ts, request_id) = 1
), picked AS (
    SELECT setting, request_id, true AS applied FROM inserts
    UNION ALL (
        SELECT setting, responses.request_id, true
        FROM responses LEFT JOIN accounts USING (nino) LEFT JOIN inserts USING (setting, nino)
        WHERE outcome = 'updated' AND responses.ts >= coalesce(opened_at, inserts.ts)
        QUALIFY row_number() OVER (PARTITION BY setting, nino ORDER BY responses.ts DESC, responses.request_id DESC) = 1
    )
)
SELECT setting, request_id, outcome, status, error_detail, in_outbox, coalesce(applied, false) AS applied
FROM responses LEFT JOIN picked USING (setting, request_id)
