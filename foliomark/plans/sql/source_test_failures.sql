WITH outcomes(table_name, row_id, result) AS (
    SELECT 'raw_market_data', id, unnest([
        ('unique', 'id', count(*) OVER (PARTITION BY id) > 1),
        ('accepted_range', 'price', price NOT BETWEEN 0 AND 50000)
    ]) FROM raw_market_data
    UNION ALL
    SELECT 'raw_portfolio_holdings', id, unnest([
        ('accepted_range', 'shares', shares < 0), ('accepted_range', 'avg_cost', avg_cost < 0)
    ]) FROM raw_portfolio_holdings
    UNION ALL
    SELECT 'raw_transactions', id, unnest([
        ('accepted_values', 'action', action NOT IN ('BUY', 'SELL', 'DIVIDEND', 'SPLIT')),
        ('accepted_range', 'shares', shares < 0), ('accepted_range', 'price', price < 0)
    ]) FROM raw_transactions
    UNION ALL
    SELECT 'data_quality_checks', id::VARCHAR, unnest([
        ('not_null', 'table_name', table_name IS NULL), ('not_null', 'check_result', check_result IS NULL)
    ]) FROM data_quality_checks
)
SELECT table_name, result[1] AS test, result[2] AS column_name, row_id, count(*) AS row_count
FROM outcomes
WHERE result[3]
GROUP BY ALL
UNION ALL
SELECT 'raw_market_data', 'unique_combination', 'symbol,price_timestamp', min(id), count(*)
FROM raw_market_data
GROUP BY symbol, price_timestamp
HAVING count(*) > 1
