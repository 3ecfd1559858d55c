SELECT banks.* FROM applications JOIN (
    SELECT request_id,
        max(value) FILTER (path = '/nbaDetails/sortCode') AS sort_code,
        max(value) FILTER (path = '/nbaDetails/accountNumber') AS account_number,
        max(value) FILTER (path = '/nbaDetails/rollNumber') AS roll_number,
        max(value) FILTER (path = '/nbaDetails/accountName') AS account_name,
        bool_or(value <> sent) AS changed,
        request_id NOT IN (SELECT request_id FROM broken_limits WHERE path LIKE '/nbaDetails/%') AS usable
    FROM application_cells
    WHERE path LIKE '/nbaDetails/%'
        AND request_id NOT IN (SELECT request_id FROM decode_errors WHERE path LIKE '/nbaDetails/%')
    GROUP BY request_id
) AS banks USING (request_id)
