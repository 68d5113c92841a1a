-- Purchases and sales that have moved shares.
SELECT *, CASE action WHEN 'BUY' THEN shares ELSE -shares END AS net_shares
FROM raw_transactions
WHERE action IN ('BUY', 'SELL') AND shares > 0 AND price > 0 AND transaction_date <= DATE '2025-06-30'
