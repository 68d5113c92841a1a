WITH offered(table_name, id, second_key, created_at) AS (
    SELECT 'raw_market_data', id, [id], created_at FROM raw_market_data
    UNION ALL SELECT 'raw_benchmark_data', id, [id], created_at FROM raw_benchmark_data
    UNION ALL SELECT 'raw_portfolio_holdings', id, [account_id, symbol], created_at FROM raw_portfolio_holdings
    UNION ALL SELECT 'raw_transactions', id, [transaction_id], created_at FROM raw_transactions
    UNION ALL SELECT 'raw_economic_indicators', id, [indicator_name, indicator_date::TEXT], created_at
              FROM raw_economic_indicators
    UNION ALL SELECT 'job_runs', id::TEXT, [id::TEXT], created_at FROM job_runs
), judged AS (
    SELECT table_name, coalesce(created_at < TIMESTAMPTZ '2025-06-01 00:00:00+00', false) AS is_early,
           row_number() OVER (PARTITION BY table_name, second_key ORDER BY is_early DESC, id) = 1 AS is_first,
           CASE WHEN bool_or(is_early) OVER (PARTITION BY table_name, id) THEN 'id_stored'
                WHEN bool_or(is_early) OVER (PARTITION BY table_name, second_key) THEN 'key_stored'
                WHEN is_first THEN 'appended' ELSE 'repeated' END AS fate
    FROM offered
)
SELECT table_name, count(*) FILTER (is_early AND is_first) AS rows_before, count(*) AS rows_offered,
       count(*) FILTER (fate = 'id_stored') AS id_stored, count(*) FILTER (fate = 'key_stored') AS key_stored,
       count(*) FILTER (fate = 'repeated') AS repeated, count(*) FILTER (fate = 'appended') AS appended,
       rows_before + appended AS rows_after
FROM judged
GROUP BY table_name
