WITH details AS (
    SELECT count(*) AS total_records,
           count(*) FILTER (price_timestamp >= TIMESTAMPTZ '2025-06-29 20:00:00+00') AS fresh_records,
           24 AS threshold_hours, coalesce(100 * fresh_records / nullif(total_records, 0), 0) AS accuracy
    FROM raw_market_data
    WHERE price_timestamp >= TIMESTAMPTZ '2025-06-28 00:00:00+00'
)
SELECT 'market_data_freshness' AS check_name, accuracy >= 95 AS passed, accuracy, * EXCLUDE (accuracy)
FROM details
