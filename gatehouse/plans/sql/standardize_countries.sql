SELECT sent AS raw_country, value AS country_code, coalesce(regexp_full_match(value, '[A-Z]{2}'), true) AS valid,
    count(*) AS requests
FROM application_cells
WHERE path = '/contactDetails/countryCode' AND sent IS NOT NULL
GROUP BY ALL
