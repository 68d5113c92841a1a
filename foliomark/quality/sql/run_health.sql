WITH finals AS (
    SELECT *, count(*) OVER task_run AS attempts,
           (min(start_time) OVER task_run AT TIME ZONE 'UTC')::DATE AS run_date
    FROM (SELECT * REPLACE (coalesce(task_id, 'unknown') AS task_id) FROM job_runs)
    WINDOW task_run AS (PARTITION BY dag_id, run_id, task_id)
    QUALIFY row_number() OVER (PARTITION BY dag_id, run_id, task_id ORDER BY start_time DESC, id DESC) = 1
)
SELECT dag_id, task_id, run_date, count(*) AS task_runs, sum(attempts - 1)::BIGINT AS retries,
       count(*) FILTER (status = 'SUCCESS') AS succeeded, count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status = 'RUNNING' AND start_time < TIMESTAMPTZ '2025-06-30 19:00:00+00') AS hung,
       coalesce(sum(records_processed) FILTER (status = 'SUCCESS'), 0)::BIGINT AS records_processed,
       median((epoch_us(end_time) - epoch_us(start_time)) / 1e6) FILTER (status = 'SUCCESS') AS median_seconds
FROM finals
GROUP BY ALL
