WITH results AS (
    SELECT *, lead(check_timestamp) OVER history AS next_time, row_number() OVER history AS place,
           row_number() OVER (PARTITION BY check_name, check_result ORDER BY check_timestamp, id) AS own_place
    FROM data_quality_checks
    WHERE check_timestamp IS NOT NULL AND check_result IS NOT NULL
    WINDOW history AS (PARTITION BY check_name ORDER BY check_timestamp, id)
)
SELECT check_name, first(id ORDER BY place) AS first_id, min(check_timestamp) AS started_at,
       max(check_timestamp) AS last_failed_at, count(*) AS failure_count,
       min(accuracy_percentage) AS worst_accuracy, last(next_time ORDER BY place) AS recovered_at
FROM results
WHERE NOT check_result
GROUP BY check_name, place - own_place
