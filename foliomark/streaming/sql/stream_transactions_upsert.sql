WITH usable AS (
    FROM transactions_feed
    WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND symbol IS NOT NULL
      AND transaction_date <= DATE '2025-06-30' AND shares > 0 AND price > 0 AND coalesce(fees, 0) >= 0
      AND action IN ('BUY', 'SELL', 'DIVIDEND', 'SPLIT', 'TRANSFER_IN', 'TRANSFER_OUT')
      AND (settlement_date < transaction_date OR length(transaction_id) > 255 OR length(account_id) > 100
           OR length(symbol) > 20 OR length(exchange) > 20 OR length(currency) > 3) IS NOT TRUE
)
SELECT transaction_id, account_id, transaction_date, symbol, action, shares, price, fees, record_id,
       count(id) OVER (PARTITION BY transaction_id) > 0 AS was_stored
FROM (FROM raw_transactions UNION ALL BY NAME FROM usable)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY record_id DESC NULLS LAST) = 1
