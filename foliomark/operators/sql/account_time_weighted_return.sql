WITH positions AS (
    SELECT account_id, symbol, price_date, close_price, prev_close, sum(net_shares) AS held
    FROM {{executed_trades}} JOIN {{daily_returns}} USING (symbol)
    WHERE transaction_date < price_date AND prev_close IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT account_id, price_date, sum(held * close_price) / sum(held * prev_close) AS growth
    FROM positions
    WHERE held > 0
    GROUP BY ALL
)
SELECT account_id, min(price_date) AS first_date, max(price_date) AS last_date, count(*) AS return_days,
       product(growth) - 1 AS time_weighted_return
FROM days
GROUP BY account_id
