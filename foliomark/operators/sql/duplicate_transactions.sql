SELECT transaction_id, account_id, symbol, transaction_date,
       first_value(transaction_id) OVER bookings AS original_transaction_id,
       count(*) OVER bookings AS group_size,
       shares::DECIMAL(38, 8) * price AS gross_amount
FROM raw_transactions
WINDOW bookings AS (
    PARTITION BY account_id, symbol, action, transaction_date, shares, price, fees
    ORDER BY created_at NULLS LAST, transaction_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY transaction_id <> original_transaction_id
