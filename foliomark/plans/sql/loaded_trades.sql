-- The trades after the daily refresh has loaded them.
FROM raw_transactions UNION ALL BY NAME FROM {{transactions_append}}
