SELECT table_name, year(price_timestamp AT TIME ZONE 'UTC')::INT AS partition_year, count(*) AS row_count,
       count(DISTINCT symbol) AS symbol_count, min(price_timestamp) AS first_timestamp,
       max(price_timestamp) AS last_timestamp, sum(price) AS price_sum
FROM (
    SELECT 'raw_market_data' AS table_name, * FROM raw_market_data
    UNION ALL BY NAME
    SELECT 'raw_benchmark_data' AS table_name, * FROM raw_benchmark_data
)
GROUP BY ALL
