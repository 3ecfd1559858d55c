SELECT feature, enabled, count(*) AS runs, min(ns) AS min_ns, avg(ns) AS mean_ns, max(ns) AS max_ns,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT log_id, ts, parts.feature AS feature, parts.enabled = 'true' AS enabled,
        sum(regexp_extract(term, '[0-9]+')::BIGINT * size)::BIGINT AS ns
    FROM (
        SELECT *, unnest(string_split(parts.duration, ' ')) AS term
        FROM (
            SELECT DISTINCT log_id, ts, regexp_extract(message,
                'Feature ([A-Za-z0-9-]+) \(enabled: (true|false)\) executed in '
                    || '([0-9]{1,3}(?:d|h|m|s|ms|μs|ns)(?: [0-9]{1,3}(?:d|h|m|s|ms|μs|ns))?)$',
                ['feature', 'enabled', 'duration']) AS parts
            FROM service_logs
        )
    )
    JOIN (VALUES
        ('d', 86400000000000), ('h', 3600000000000), ('m', 60000000000), ('s', 1000000000), ('ms', 1000000),
        ('μs', 1000), ('ns', 1)
    ) AS units(unit, size) ON unit = ltrim(term, '0123456789')
    GROUP BY ALL
)
GROUP BY ALL
