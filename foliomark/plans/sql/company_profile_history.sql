WITH compared AS (
    SELECT *, [name, primary_exchange, type, currency_name] AS tracked,
           tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY symbol ORDER BY fetched_at, response_id) AS opens
    FROM {{company_info}}
    WHERE symbol IS NOT NULL
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY symbol ORDER BY fetched_at, response_id))::INT AS version_no
    FROM compared
)
SELECT symbol, version_no, name, primary_exchange, type, currency_name, min(fetched_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY symbol ORDER BY version_no) AS valid_to, count(*) AS response_count
FROM numbered
GROUP BY symbol, version_no, name, primary_exchange, type, currency_name
