SELECT threshold::INT AS threshold, count(earnings) AS admitted,
    count(earnings) - count(account_number) AS without_account,
    admitted - lag(admitted, 1, 0) OVER (ORDER BY threshold) AS added,
    admitted / nullif((SELECT count(earnings) FROM claimants), 0) AS share
FROM generate_series(0, 2000, 25) AS thresholds(threshold)
LEFT JOIN (SELECT * FROM claimants LEFT JOIN accounts USING (nino)) ON earnings <= threshold
GROUP BY threshold
