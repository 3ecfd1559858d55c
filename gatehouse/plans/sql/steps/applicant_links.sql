-- Every pair of applicants who share a detail, in both directions.
WITH details AS (
    SELECT DISTINCT nino, unnest([
        'bank ' || fields['/nbaDetails/sortCode'] || ' ' || fields['/nbaDetails/accountNumber'] || ' '
            || coalesce(fields['/nbaDetails/rollNumber'], ''),
        'email ' || nullif(translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
        'phone ' || nullif(fields['/contactDetails/phoneNumber'], '')
    ]) AS detail
    FROM accepted
)
SELECT DISTINCT one.nino, other.nino AS neighbour FROM details AS one JOIN details AS other USING (detail)
