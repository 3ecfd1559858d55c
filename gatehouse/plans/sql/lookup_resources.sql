SELECT request_id, resource, asked.nino, resource IN ('account', 'transactions') AND holder.nino IS NOT NULL AS found,
    CASE WHEN resource = 'account' THEN holder.account_number END AS account_number,
    CASE WHEN resource = 'account' THEN holder.email END AS email,
    CASE WHEN found AND resource = 'transactions' THEN count(entry_id) END AS entries,
    CASE WHEN found AND resource = 'transactions' THEN coalesce(sum(amount), 0)::DECIMAL(28, 2) END AS balance,
    CASE WHEN found AND resource = 'transactions' THEN last(entry_id ORDER BY entry.ts, entry_id) END AS last_entry_id
FROM (SELECT DISTINCT request_id, ts, resource, params['nino'][1] AS nino FROM account_queries) AS asked
LEFT JOIN accounts AS holder ON holder.nino = asked.nino
LEFT JOIN (SELECT DISTINCT * FROM account_transactions) AS entry ON entry.nino = asked.nino AND entry.ts <= asked.ts
GROUP BY request_id, resource, asked.nino, holder.nino, holder.account_number, holder.email
