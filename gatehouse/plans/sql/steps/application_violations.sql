SELECT *, 'decode' AS verdict FROM decode_errors
UNION ALL
SELECT *, 'contract' FROM broken_limits ANTI JOIN decode_errors USING (request_id)
