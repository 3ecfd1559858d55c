SELECT caller, max(recent) AS peak, first(ts ORDER BY recent DESC, ts) AS peak_at, count(*) AS refusals,
    len(list_distinct(flatten(list(coalesce(ninos, []))))) AS people_asked
FROM (
    SELECT *, count(*) OVER (PARTITION BY caller ORDER BY epoch_us(ts) RANGE 600000000 PRECEDING) AS recent
    FROM sign_ins WHERE refusal IS NOT NULL AND caller IS NOT NULL
)
LEFT JOIN (SELECT DISTINCT request_id, params['nino'] AS ninos FROM account_queries) USING (request_id)
GROUP BY caller
HAVING peak >= 5
