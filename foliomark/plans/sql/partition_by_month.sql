SELECT strftime(price_timestamp AT TIME ZONE 'UTC', '%Y_%m') AS partition_month,
       count(*) FILTER (coalesce(created_at, price_timestamp) < TIMESTAMPTZ '2025-06-01 00:00:00+00')
           AS first_load_rows,
       count(*) - first_load_rows AS second_load_rows, count(*) AS row_count, sum(price) AS price_sum,
       CASE 0 WHEN first_load_rows THEN 'created' WHEN second_load_rows THEN 'untouched' ELSE 'extended' END
           AS change
FROM raw_market_data
GROUP BY partition_month
