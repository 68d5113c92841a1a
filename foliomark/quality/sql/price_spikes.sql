WITH ticks AS (
    SELECT DISTINCT id, symbol, price_timestamp, price FROM raw_market_data WHERE price > 0.01 AND price < 50000
), neighbourhoods AS (
    SELECT *, list_sort(list(price) OVER around) AS prices
    FROM ticks
    WINDOW around AS (
        PARTITION BY symbol ORDER BY price_timestamp, id ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT id, symbol, price_timestamp, price,
       ((prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) * 0.5)::DECIMAL(20, 5) AS median_price,
       price / median_price - 1 AS deviation
FROM neighbourhoods
WHERE len(prices) >= 3 AND 4 * abs(price - median_price) > median_price
