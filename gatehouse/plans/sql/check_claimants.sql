SELECT request_id, if(claimants.nino IS NULL, 'N', 'Y') AS claimant,
    CASE WHEN earnings IS NOT NULL AND NOT isnan(threshold) THEN if(earnings::DOUBLE <= threshold, 'Y', 'N') END
        AS within_threshold
FROM claimant_checks LEFT JOIN claimants ON claimants.nino = claimant_checks.nino
