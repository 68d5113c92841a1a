-- Tests that the input tables' own keys and not-null columns rule out cannot have failures.
WITH declared(table_name, test, column_names) AS (
    VALUES ('raw_market_data', 'not_null', ['id', 'symbol', 'price', 'price_timestamp']),
           ('raw_market_data', 'unique', ['id']),
           ('raw_market_data', 'accepted_range', ['price']),
           ('raw_market_data', 'unique_combination', ['symbol,price_timestamp']),
           ('raw_portfolio_holdings', 'not_null', ['id', 'symbol', 'shares', 'avg_cost']),
           ('raw_portfolio_holdings', 'unique', ['id']),
           ('raw_portfolio_holdings', 'accepted_range', ['shares', 'avg_cost']),
           ('raw_portfolio_holdings', 'unique_combination', ['account_id,symbol']),
           ('raw_transactions', 'not_null', ['id', 'transaction_date', 'symbol', 'action', 'shares', 'price']),
           ('raw_transactions', 'unique', ['id']),
           ('raw_transactions', 'accepted_values', ['action']),
           ('raw_transactions', 'accepted_range', ['shares', 'price']),
           ('data_quality_checks', 'not_null', ['id', 'table_name', 'check_name', 'check_result']),
           ('data_quality_checks', 'unique', ['id'])
)
SELECT table_name, test, column_name,
       coalesce(sum(if(test LIKE 'unique%', sign(row_count), row_count)), 0)::BIGINT AS failures,
       if(failures > 0, 'warn', 'pass') AS status
FROM (SELECT table_name, test, unnest(column_names) AS column_name FROM declared)
LEFT JOIN {{source_test_failures}} USING (table_name, test, column_name)
GROUP BY table_name, test, column_name
