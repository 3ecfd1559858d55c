SELECT request_id, compact_nino,
    CASE
        WHEN nino IN (SELECT nino FROM claimants) THEN 'as_typed'
        WHEN compact_nino IN (SELECT nino FROM claimants) THEN 'after_compacting'
        ELSE 'no'
    END AS matched
FROM (
    SELECT *, regexp_replace(
        regexp_replace(regexp_replace(nino, '[\t\n\r]', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
        '[ \x0B\x0C]{2,}| ', '', 'g') AS compact_nino
    FROM claimant_checks
)
