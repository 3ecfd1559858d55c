SELECT nino, count(DISTINCT request_id) AS calls, (sum(calls) OVER ())::BIGINT AS total_calls
FROM provider_calls WHERE nino IS NOT NULL GROUP BY nino
QUALIFY calls * 1000 >= total_calls
