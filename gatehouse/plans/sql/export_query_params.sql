SELECT DISTINCT request_id, resource, parameter.key AS name,
    (generate_subscripts(parameter.value, 1) - 1)::INT AS position,
    unnest(parameter.value) AS value
FROM (SELECT request_id, resource, unnest(map_entries(params)) AS parameter FROM account_queries)
