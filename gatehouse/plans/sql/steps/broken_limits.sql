-- The limits that cleansed values break, whether or not the rest of their application decodes.
SELECT request_id, path, 'minLength' AS rule FROM application_cells WHERE length(value) < min_length
UNION ALL
SELECT request_id, path, 'maxLength' FROM application_cells WHERE length(value) > max_length
UNION ALL
SELECT request_id, path, 'pattern' FROM application_cells
WHERE NOT CASE path
    WHEN '/nino' THEN regexp_full_match(value, '[A-CEGHJ-PR-TW-Z][A-CEGHJ-NPR-TW-Z][0-9]{6}[A-D]|XX999999X')
    WHEN '/contactDetails/countryCode' THEN regexp_matches(value, '[A-Z]{2}')
    WHEN '/contactDetails/email' THEN regexp_full_match(value, '.{1,64}@.{1,252}')
        AND NOT regexp_matches(value, '[\r\x{85}\x{2028}\x{2029}]')
    WHEN '/contactDetails/communicationPreference' THEN regexp_matches(value, '00|02')
    WHEN '/registrationChannel' THEN value IN ('online', 'callCentre')
    WHEN '/nbaDetails/sortCode' THEN regexp_full_match(value, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
    WHEN '/nbaDetails/accountNumber' THEN regexp_full_match(value, '[0-9]{1,8}')
    WHEN '/nbaDetails/rollNumber' THEN regexp_full_match(value, '[0-9A-Za-z/.-]{4,18}')
END
