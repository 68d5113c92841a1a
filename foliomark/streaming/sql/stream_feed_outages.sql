WITH failures AS (
    SELECT request_symbol, fetched_at,
           fetched_at > lag(fetched_at) OVER (PARTITION BY request_symbol ORDER BY fetched_at) + INTERVAL 30 MINUTES
               AS follows_pause
    FROM {{screened_responses}}
    WHERE reason IN ('no_body', 'bad_json', 'api_error')
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY request_symbol ORDER BY fetched_at) AS outage
    FROM failures
)
SELECT request_symbol, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure,
       count(*) AS failure_count
FROM numbered
GROUP BY request_symbol, outage
