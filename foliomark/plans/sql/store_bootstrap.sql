WITH screened(table_name, breaks_rule) AS (
    SELECT 'raw_market_data', price NOT BETWEEN 0.01 AND 100000 OR volume < 0 OR length(symbol) > 20
                              OR length(source) > 50 OR price_timestamp > TIMESTAMPTZ '2025-06-30 20:00:00+00'
    FROM raw_market_data
    UNION ALL
    SELECT 'raw_benchmark_data', price <= 0 OR length(symbol) > 20 OR length(source) > 50 FROM raw_benchmark_data
    UNION ALL
    SELECT 'raw_portfolio_holdings',
           shares < 0 OR avg_cost <= 0 OR length(currency) > 3 OR length(symbol) > 20 OR length(asset_class) > 50
           OR greatest(length(account_id), length(sector), length(industry)) > 100
    FROM raw_portfolio_holdings
    UNION ALL
    SELECT 'raw_transactions',
           action NOT IN ('BUY', 'SELL', 'DIVIDEND', 'SPLIT', 'TRANSFER_IN', 'TRANSFER_OUT') OR shares <= 0
           OR price <= 0 OR fees < 0 OR transaction_date > DATE '2025-06-30' OR settlement_date < transaction_date
           OR length(currency) > 3 OR greatest(length(symbol), length(exchange)) > 20 OR length(source) > 50
           OR length(account_id) > 100 OR length(transaction_id) > 255
    FROM raw_transactions
    UNION ALL
    SELECT 'raw_economic_indicators', length(indicator_name) > 100 OR length(frequency) > 20
                                      OR greatest(length(units), length(source)) > 50
    FROM raw_economic_indicators
    UNION ALL
    SELECT 'job_runs', status NOT IN ('RUNNING', 'SUCCESS', 'FAILED', 'SKIPPED')
                       OR greatest(length(dag_id), length(task_id)) > 100 OR length(run_id) > 250
    FROM job_runs
), tables AS (
    SELECT unnest(['raw_market_data', 'raw_benchmark_data', 'raw_portfolio_holdings', 'raw_transactions',
                   'raw_economic_indicators', 'job_runs']) AS table_name
)
SELECT table_name, count(screened.table_name) AS rows_read,
       rows_read - count(*) FILTER (breaks_rule) AS rows_written, rows_read - rows_written AS rows_rejected
FROM tables LEFT JOIN screened USING (table_name)
GROUP BY table_name
