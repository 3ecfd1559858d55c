WITH summary AS (
    SELECT operation, count(*) AS timed, min(timer_ns) AS min_ns, avg(timer_ns) AS mean_ns, max(timer_ns) AS max_ns,
        min(timer_ns) FILTER (place * 100 >= total * 50) AS p50_ns,
        min(timer_ns) FILTER (place * 100 >= total * 95) AS p95_ns,
        min(timer_ns) FILTER (place * 100 >= total * 99) AS p99_ns
    FROM (
        SELECT operation, timer_ns, row_number() OVER (PARTITION BY operation ORDER BY timer_ns) AS place,
            count(*) OVER (PARTITION BY operation) AS total
        FROM read_replies WHERE timer_ns IS NOT NULL
    )
    GROUP BY operation
), spelt AS (
    SELECT ns, if(ns = 0, '0ns', array_to_string(list_filter([
        (ns // 86400000000000) || 'd', (ns // 3600000000000 % 24) || 'h', (ns // 60000000000 % 60) || 'm',
        (ns // 1000000000 % 60) || 's', (ns // 1000000 % 1000) || 'ms', (ns // 1000 % 1000) || 'μs', (ns % 1000) || 'ns'
    ], lambda term: term[1] <> '0')[1:2], ' ')) AS text
    FROM (SELECT p50_ns AS ns FROM summary UNION SELECT max_ns FROM summary)
)
SELECT summary.*, middle.text AS p50_text, longest.text AS max_text
FROM summary JOIN spelt AS middle ON middle.ns = p50_ns JOIN spelt AS longest ON longest.ns = max_ns
