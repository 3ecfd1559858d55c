SELECT ts::DATE AS day, operation, sum(copies)::BIGINT AS rows_in, count(*) AS rows_kept,
    count(*) FILTER (logged_at > ts + INTERVAL 10 MINUTE) AS late_rows,
    sum(len(regexp_extract_all(concat(response_body, ' ', transport_error), '[A-Za-z]{2}[0-9]{6}[A-Za-z]')))::BIGINT
        AS masked
FROM (SELECT *, count(*) AS copies FROM provider_replies GROUP BY ALL)
GROUP BY ALL
