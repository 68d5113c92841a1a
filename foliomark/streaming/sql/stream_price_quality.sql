WITH ticks AS (
    SELECT source, price, price_timestamp AT TIME ZONE 'UTC' AS traded,
           coalesce(created_at AT TIME ZONE 'UTC', traded) AS arrived
    FROM raw_market_data
)
SELECT source, date_trunc('hour', arrived) AT TIME ZONE 'UTC' AS window_start, count(*) AS total_records,
       count(*) FILTER (price BETWEEN 0.01 AND 50000) AS valid_records,
       count(*) FILTER (arrived > traded + INTERVAL 24 HOURS) AS late_records,
       100 * valid_records / total_records AS accuracy, accuracy >= 99 AS passed
FROM ticks
GROUP BY source, window_start
