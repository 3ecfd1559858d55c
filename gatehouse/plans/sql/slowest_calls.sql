SELECT slowest.*, correlation_id FROM (
    SELECT ts::DATE AS day, operation,
        (row_number() OVER (PARTITION BY day, operation ORDER BY elapsed_ns DESC, reply_id))::INT AS place,
        reply_id, request_id, elapsed_ns, upstream_status
    FROM read_replies WHERE elapsed_ns >= 0
    QUALIFY place <= 10
) AS slowest LEFT JOIN sign_ins USING (request_id)
