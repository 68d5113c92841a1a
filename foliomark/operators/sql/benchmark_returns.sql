-- The benchmark's return on each day that has one.
WITH closes AS (
    SELECT (price_timestamp AT TIME ZONE 'UTC')::DATE AS price_date,
           last(price ORDER BY price_timestamp, id) AS close_price
    FROM raw_benchmark_data
    WHERE symbol = 'SPY' AND price > 0.01 AND price < 50000 AND price_date >= DATE '2023-06-30'
    GROUP BY ALL
)
SELECT price_date, close_price / lag(close_price) OVER (ORDER BY price_date) - 1 AS market_return
FROM closes
QUALIFY market_return IS NOT NULL
