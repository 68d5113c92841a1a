WITH placed AS (
    SELECT price, strftime(price_timestamp AT TIME ZONE 'UTC', '%Y_%m') AS partition_month,
           price_timestamp >= TIMESTAMPTZ '2023-06-30 00:00:00+00'
           OR rank() OVER (PARTITION BY symbol ORDER BY price_timestamp DESC, id DESC) = 1 AS is_live
    FROM raw_market_data
)
SELECT partition_month, count(*) FILTER (is_live) AS live_rows, count(*) FILTER (NOT is_live) AS archived_rows,
       sum(if(is_live, price, 0)) AS live_price_sum, sum(if(is_live, 0, price)) AS archived_price_sum
FROM placed
GROUP BY partition_month
