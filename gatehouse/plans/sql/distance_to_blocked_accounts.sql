WITH RECURSIVE reach(nino, hops, nearest_blocked) USING KEY (nino) AS (
    SELECT DISTINCT nino, 0, nino FROM accepted JOIN accounts USING (nino) WHERE blocked
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_blocked) FROM reach JOIN applicant_links USING (nino)
    WHERE neighbour NOT IN (SELECT nino FROM recurring.reach)
    GROUP BY neighbour
)
SELECT * FROM reach
