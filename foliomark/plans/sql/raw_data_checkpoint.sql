WITH counts(table_name, element_count, most_rows, result) AS (
    SELECT 'raw_market_data', count(*), 10000, unnest([
        ('row_count', '*', NULL),
        ('not_null', 'symbol', count(*) - count(symbol)),
        ('not_null', 'price', count(*) - count(price)),
        ('between', 'price', count(*) FILTER (price NOT BETWEEN 0.01 AND 100000)),
        ('of_type', 'price_timestamp', 0),
        ('parseable', 'price_timestamp', 0)
    ])
    FROM raw_market_data
    WHERE price_timestamp >= TIMESTAMPTZ '2025-06-29 00:00:00+00'
    UNION ALL
    SELECT 'raw_portfolio_holdings', count(*), 1000, unnest([
        ('row_count', '*', NULL),
        ('not_null', 'symbol', count(*) - count(symbol)),
        ('not_null', 'shares', count(*) - count(shares)),
        ('between', 'shares', count(*) FILTER (shares < 0)),
        ('between', 'avg_cost', count(*) FILTER (avg_cost NOT BETWEEN 0.01 AND 100000)),
        ('regex', 'symbol', count(*) FILTER (NOT regexp_full_match(symbol, '[A-Z]{1,5}')))
    ])
    FROM raw_portfolio_holdings
    WHERE shares > 0
    UNION ALL
    SELECT 'raw_transactions', count(*), NULL, unnest([
        ('not_null', 'transaction_id', count(*) - count(transaction_id)),
        ('unique', 'transaction_id', count(transaction_id) FILTER (namesakes > 1)),
        ('in_set', 'action',
         count(*) FILTER (action NOT IN ('BUY', 'SELL', 'DIVIDEND', 'SPLIT', 'TRANSFER_IN', 'TRANSFER_OUT'))),
        ('between', 'shares', count(*) FILTER (shares < 0)),
        ('between', 'price', count(*) FILTER (price NOT BETWEEN 0.01 AND 100000))
    ])
    FROM (
        SELECT *, count(*) OVER (PARTITION BY transaction_id) AS namesakes
        FROM raw_transactions
        WHERE transaction_date >= DATE '2025-05-31'
    )
)
SELECT table_name, result[1] AS rule, result[2] AS column_name, element_count, result[3] AS unexpected_count,
       coalesce(unexpected_count = 0, element_count BETWEEN 1 AND most_rows) AS success
FROM counts
