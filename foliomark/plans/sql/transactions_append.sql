WITH recent AS (
    FROM transactions_feed
    WHERE transaction_date BETWEEN DATE '2025-05-31' AND DATE '2025-06-30'
    QUALIFY bool_and(coalesce(action, '') IN ('BUY', 'SELL', 'DIVIDEND', 'SPLIT')) OVER (PARTITION BY batch_id)
)
SELECT transaction_id, account_id, transaction_date, symbol, action, shares, price, fees,
       round(shares::DECIMAL(38, 8) * price + CASE action WHEN 'BUY' THEN fees WHEN 'SELL' THEN -fees ELSE 0 END, 2)
           ::DECIMAL(19, 2) AS total_amount,
       currency, exchange, settlement_date, notes
FROM recent ANTI JOIN {{row_constraints}} USING (record_id) ANTI JOIN raw_transactions USING (transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY record_id) = 1
