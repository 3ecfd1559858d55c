WITH RECURSIVE reach(origin, nino) AS (
    SELECT DISTINCT nino, nino FROM accepted
    UNION
    SELECT origin, neighbour FROM reach JOIN applicant_links USING (nino)
)
SELECT origin AS nino, min(nino) AS group_id, count(*) AS group_size FROM reach GROUP BY origin
