SELECT symbol, price_timestamp, id, price, volume, count(*) OVER same_time AS copies,
       count(DISTINCT price) OVER same_time > 1 AS conflicting
FROM raw_market_data
WINDOW same_time AS (PARTITION BY symbol, price_timestamp)
QUALIFY row_number() OVER (PARTITION BY symbol, price_timestamp ORDER BY created_at DESC NULLS LAST, id DESC) = 1
