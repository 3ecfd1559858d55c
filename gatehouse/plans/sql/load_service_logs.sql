WITH lines AS (
    SELECT DISTINCT log_id, ts, severity,
        if(starts_with(message, 'For NINO ['), nullif(instr(message, '], '), 0), NULL) AS nino_end,
        message[11:nino_end - 1] AS nino, coalesce(message[nino_end + 3:], message) AS rest,
        if(starts_with(rest, 'for CorrelationId '), nullif(instr(rest, ', '), 0), NULL) AS id_end,
        rest[19:id_end - 1] AS correlation_id, coalesce(rest[id_end + 2:], rest) AS unmasked
    FROM service_logs
)
SELECT log_id, lines.ts, severity, nino, lines.correlation_id,
    regexp_replace(unmasked, '[A-Za-z]{2}[0-9]{6}[A-Za-z]', '<NINO>', 'g') AS text, request_id
FROM lines LEFT JOIN sign_ins ON sign_ins.correlation_id = nullif(lines.correlation_id, '')
    AND epoch_us(lines.ts) - epoch_us(sign_ins.ts) BETWEEN 0 AND 60000000
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY sign_ins.ts DESC, request_id DESC) = 1
