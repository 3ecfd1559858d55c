SELECT fields['/nbaDetails/sortCode'] AS sort_code, fields['/nbaDetails/accountNumber'] AS account_number,
    count(DISTINCT nino) AS people, count(*) AS requests,
    count(DISTINCT fields['/nbaDetails/rollNumber']) AS roll_numbers,
    first(nino ORDER BY ts, request_id) AS first_nino
FROM accepted WHERE sort_code IS NOT NULL
GROUP BY ALL
HAVING people > 1
