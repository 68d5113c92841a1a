SELECT symbol, min(price_date) AS first_date, max(price_date) AS last_date, count(daily_return) AS return_days,
       product(1 + daily_return) - 1 AS time_weighted_return
FROM {{daily_returns}}
GROUP BY symbol
