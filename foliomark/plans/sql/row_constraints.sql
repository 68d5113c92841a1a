WITH outcomes AS (
    SELECT record_id, 'not_null' AS rule,
           COLUMNS(['transaction_id', 'account_id', 'transaction_date', 'symbol', 'action', 'shares', 'price']) IS NULL
    FROM transactions_feed
    UNION ALL BY NAME
    SELECT record_id, 'max_length' AS rule, length(transaction_id) > 255 AS transaction_id,
           length(account_id) > 100 AS account_id, length(symbol) > 20 AS symbol, length(action) > 20 AS action,
           length(exchange) > 20 AS exchange, length(currency) > 3 AS currency
    FROM transactions_feed
    UNION ALL BY NAME
    SELECT record_id, 'check' AS rule,
           action NOT IN ('BUY', 'SELL', 'DIVIDEND', 'SPLIT', 'TRANSFER_IN', 'TRANSFER_OUT') AS action,
           shares <= 0 AS shares, price <= 0 AS price, fees < 0 AS fees,
           settlement_date < transaction_date AS settlement_date,
           transaction_date > DATE '2025-06-30' AS transaction_date
    FROM transactions_feed
)
SELECT record_id, column_name, rule
FROM (UNPIVOT outcomes ON COLUMNS(* EXCLUDE (record_id, rule)) INTO NAME column_name VALUE is_broken)
WHERE is_broken
