SELECT reply_id,
    CASE alert WHEN 'claimant_call' THEN 'transport_error' WHEN 'claimant_status' THEN 'unexpected_status'
        ELSE 'answered' END AS outcome,
    if(outcome = 'answered', 200, 500) AS status,
    CASE WHEN status = 200 AND json_type(doc, '/ucClaimant') = 'VARCHAR' THEN doc ->> '/ucClaimant' END AS claimant,
    CASE WHEN status = 200 AND json_type(doc, '/withinThreshold') = 'VARCHAR' THEN doc ->> '/withinThreshold' END
        AS within_threshold,
    alert, alert IS NOT NULL AS counted_error
FROM (SELECT reply_id FROM provider_replies) JOIN read_replies USING (reply_id)
WHERE operation = 'claimant_check'
