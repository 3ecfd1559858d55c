SELECT request_id, '/claimants/' || nino AS path, '607' AS system_id,
    CASE
        WHEN isnan(threshold) THEN 'NaN'
        WHEN isinf(threshold) THEN if(threshold > 0, 'Infinity', '-Infinity')
        WHEN threshold = 0 OR (abs(threshold) >= 0.001 AND abs(threshold) < 10000000) THEN threshold::VARCHAR
        ELSE concat(if(threshold < 0, '-', ''), digits[1], '.', coalesce(nullif(digits[2:], ''), '0'), 'E', exponent)
    END AS threshold_amount,
    lower(transaction_id) AS transaction_id
FROM (
    SELECT *, split_part(abs(threshold)::VARCHAR, 'e', 1) AS mantissa, trim(replace(mantissa, '.', ''), '0') AS digits,
        coalesce(try_cast(split_part(threshold::VARCHAR, 'e', 2) AS INT), try(floor(log10(abs(threshold)))::INT))
            AS exponent
    FROM well_formed_checks
)
