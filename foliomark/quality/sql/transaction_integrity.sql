WITH details AS (
    SELECT count(*) AS total_transactions,
           count(*) FILTER (action IN ('BUY', 'SELL', 'DIVIDEND', 'SPLIT')) AS valid_actions,
           count(*) FILTER (shares > 0) AS positive_shares, count(*) FILTER (price > 0) AS positive_prices,
           count(*) FILTER (transaction_date <= DATE '2025-06-30') AS valid_dates,
           coalesce(100 * (valid_actions + positive_shares + positive_prices + valid_dates)
                    / nullif(4 * total_transactions, 0), 0) AS accuracy
    FROM raw_transactions
    WHERE transaction_date >= DATE '2024-06-30'
)
SELECT 'transaction_integrity' AS check_name, accuracy >= 98 AS passed, accuracy, * EXCLUDE (accuracy)
FROM details
