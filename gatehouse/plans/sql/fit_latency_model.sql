SELECT operation, count(*) AS replies,
    if(min(x) < max(x), regr_intercept(y, x), avg(y)) AS base_ms,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS ms_per_thousand,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (
    SELECT operation, coalesce(length(response_body), 0) / 1000 AS x, elapsed_ns / 1000000 AS y
    FROM read_replies WHERE upstream_status IN (200, 201) AND elapsed_ns >= 0
)
GROUP BY operation
