WITH details AS (
    SELECT count(*) AS total_records, count(*) FILTER (price BETWEEN 0.01 AND 50000) AS valid_records,
           count(*) FILTER (price <= 0) AS zero_negative_prices, coalesce(avg(price), 0) AS avg_price,
           coalesce(min(price), 0) AS min_price, coalesce(max(price), 0) AS max_price,
           coalesce(100 * valid_records / nullif(total_records, 0), 0) AS accuracy
    FROM raw_market_data
    WHERE price_timestamp >= TIMESTAMPTZ '2025-06-29 00:00:00+00'
)
SELECT 'price_validity' AS check_name, accuracy >= 99 AS passed, accuracy, * EXCLUDE (accuracy)
FROM details
