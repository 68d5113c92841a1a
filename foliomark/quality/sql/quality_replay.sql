WITH days AS (
    SELECT DATE '2023-06-30' + n::INT AS check_date FROM range(732) AS offsets(n)
), ticks AS (
    SELECT price, price_timestamp AT TIME ZONE 'UTC' AS traded, created_at AT TIME ZONE 'UTC' AS stored
    FROM raw_market_data
), counts AS (
    SELECT check_date, count(*) AS recent, count(*) FILTER (traded >= check_date - INTERVAL 4 HOURS) AS fresh,
           count(*) FILTER (traded >= check_date - 1) AS priced,
           count(*) FILTER (traded >= check_date - 1 AND price BETWEEN 0.01 AND 50000) AS in_range
    FROM days JOIN ticks ON traded BETWEEN check_date - 2 AND check_date + INTERVAL 20 HOURS
    WHERE stored IS NULL OR stored <= check_date + INTERVAL 20 HOURS
    GROUP BY check_date
)
SELECT check_date, coalesce(recent, 0) AS freshness_total,
       coalesce(100 * fresh / recent, 0) AS freshness_accuracy, freshness_accuracy >= 95 AS freshness_passed,
       coalesce(priced, 0) AS validity_total,
       coalesce(100 * in_range / nullif(priced, 0), 0) AS validity_accuracy, validity_accuracy >= 99 AS validity_passed
FROM days LEFT JOIN counts USING (check_date)
