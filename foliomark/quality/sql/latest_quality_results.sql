SELECT check_name, check_timestamp, check_result, accuracy_percentage, total_records,
       count(*) OVER (PARTITION BY check_name) AS result_count,
       avg(accuracy_percentage) OVER (PARTITION BY check_name) AS avg_accuracy
FROM data_quality_checks
WHERE check_timestamp >= TIMESTAMPTZ '2025-06-23 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY check_name ORDER BY check_timestamp DESC, id DESC) = 1
