WITH results AS (
    SELECT check_name, 'raw_market_data' AS table_name, accuracy, passed, total_records
    FROM {{market_data_freshness}}
    UNION ALL SELECT check_name, 'raw_market_data', accuracy, passed, total_records FROM {{price_validity}}
    UNION ALL SELECT check_name, 'raw_portfolio_holdings', accuracy, passed, 0 FROM {{portfolio_consistency}}
    UNION ALL SELECT check_name, 'raw_transactions', accuracy, passed, 0 FROM {{transaction_integrity}}
    UNION ALL SELECT check_name, 'all_tables', accuracy, passed, 0 FROM {{data_completeness}}
)
SELECT *, (sum(20 * passed::INT) OVER ())::DOUBLE AS overall_score, overall_score >= 60 AS gate_passed
FROM results
