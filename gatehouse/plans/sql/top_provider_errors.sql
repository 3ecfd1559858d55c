SELECT operation, (row_number() OVER (PARTITION BY operation ORDER BY count(*) DESC, signature))::INT AS place,
    signature,
    count(*) AS replies, max(ts) AS last_ts, min(reply_id) AS example_reply_id
FROM (
    SELECT *, coalesce(if(upstream_status IS NULL, transport_error, response_body), '') AS text,
        regexp_replace(regexp_replace(text, '[A-Za-z]{2}[0-9]{6}[A-Za-z]', '<NINO>', 'g'), '[0-9]+', '#', 'g')
            AS general,
        left(regexp_replace(
            regexp_replace(regexp_replace(general, '[\t\n\r]', ' ', 'g'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
            '[ \x0B\x0C]{2,}', ' ', 'g'), 120) AS signature
    FROM read_replies WHERE upstream_status IS NULL OR upstream_status >= 400
)
GROUP BY operation, signature
QUALIFY place <= 10
