WITH closes AS (
    SELECT symbol, price_date, last(price ORDER BY price_timestamp, id) AS close_price
    FROM {{valid_ticks}}
    GROUP BY ALL
)
SELECT *, lag(price_date) OVER days AS prev_date, lag(close_price) OVER days AS prev_close,
       close_price / prev_close - 1 AS daily_return
FROM closes
WINDOW days AS (PARTITION BY symbol ORDER BY price_date)
