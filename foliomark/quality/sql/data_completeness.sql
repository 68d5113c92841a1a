WITH details AS (
    SELECT (SELECT count(*) FROM raw_market_data WHERE price_timestamp >= TIMESTAMPTZ '2025-06-30 00:00:00+00')
               AS market_data_count,
           (SELECT count(*) FROM raw_portfolio_holdings WHERE shares > 0) AS holdings_count,
           (SELECT count(*) FROM raw_transactions WHERE transaction_date >= DATE '2025-05-31')
               AS transactions_count
), scored AS (
    SELECT 100 * (1 + sign(market_data_count)::INT + sign(holdings_count)::INT) / 3 AS accuracy, * FROM details
)
SELECT 'data_completeness' AS check_name, accuracy >= 66 AS passed, * FROM scored
