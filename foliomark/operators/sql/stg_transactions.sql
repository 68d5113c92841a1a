WITH trades AS (
    SELECT *, shares::DECIMAL(38, 8) * price AS gross, (action = 'BUY')::INT - (action = 'SELL')::INT AS side
    FROM raw_transactions
    WHERE transaction_date >= DATE '2020-01-01' AND action IN ('BUY', 'SELL', 'DIVIDEND', 'SPLIT')
)
SELECT account_id, transaction_date, symbol, action, shares, price, fees,
       round(if(side = 0, gross, gross + side * fees), 2)::DECIMAL(19, 2) AS total_amount,
       notes, created_at,
       if(side = 0, 0, gross + side * coalesce(fees, 0)) AS net_amount,
       (side * shares)::DECIMAL(18, 8) AS net_shares,
       year(transaction_date)::INT AS transaction_year,
       month(transaction_date)::INT AS transaction_month,
       quarter(transaction_date)::INT AS transaction_quarter,
       true AS is_valid_action,
       transaction_date <= DATE '2025-06-30' AS is_valid_date,
       shares > 0 AND price > 0 AS is_valid_amounts
FROM trades
