SELECT log, ts::DATE AS day, count(DISTINCT id) AS events, count(*) - events AS copies,
    count(DISTINCT id) FILTER (logged_at > ts + INTERVAL 10 MINUTE) AS over_ten_minutes,
    count(DISTINCT id) FILTER (logged_at > ts + INTERVAL 1 HOUR) AS over_an_hour,
    max(epoch_us(logged_at) - epoch_us(ts)) AS max_delay_us
FROM (
    SELECT 'access_log' AS log, request_id AS id, ts, logged_at FROM access_log
    UNION ALL SELECT 'applications', request_id, ts, logged_at FROM applications
    UNION ALL SELECT 'provider_calls', request_id, ts, logged_at FROM provider_calls
    UNION ALL SELECT 'provider_replies', reply_id, ts, logged_at FROM provider_replies
)
GROUP BY log, day
