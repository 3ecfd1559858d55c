SELECT correlation_id, count(DISTINCT request_id) AS requests,
    count(DISTINCT request_id) FILTER (refusal IS NOT NULL) AS refused,
    min(sign_ins.ts) AS started_at, max(sign_ins.ts) AS ended_at,
    first(path ORDER BY sign_ins.ts, request_id) AS first_path,
    last(path ORDER BY sign_ins.ts, request_id) AS last_path,
    count(reply_id) AS replies, count(*) FILTER (failed) AS failures, coalesce(sum(timer_ns), 0)::BIGINT AS provider_ns
FROM sign_ins LEFT JOIN read_replies USING (request_id)
WHERE correlation_id <> ''
GROUP BY correlation_id
