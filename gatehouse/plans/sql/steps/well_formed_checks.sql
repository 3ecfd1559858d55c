SELECT DISTINCT * FROM claimant_checks
WHERE nino IS NOT NULL AND threshold IS NOT NULL
    AND regexp_full_match(transaction_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
