SELECT symbol, price_date, avg(close_price) OVER recent AS moving_average,
       close_price / lag(close_price, 20) OVER (PARTITION BY symbol ORDER BY price_date) - 1 AS trailing_return,
       stddev_samp(daily_return) OVER recent * sqrt(252) AS volatility
FROM {{daily_returns}}
WINDOW recent AS (PARTITION BY symbol ORDER BY price_date ROWS 19 PRECEDING)
QUALIFY count(daily_return) OVER recent = 20
