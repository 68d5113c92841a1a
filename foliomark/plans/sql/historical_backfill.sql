WITH winners AS (
    FROM (FROM {{daily_ohlc}} UNION ALL BY NAME FROM {{historical_bars}})
    WHERE price BETWEEN 0.01 AND 100000 AND volume >= 0 AND price_timestamp <= TIMESTAMPTZ '2025-06-30 20:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY symbol, price_timestamp ORDER BY response_id DESC, bar_no DESC) = 1
)
SELECT symbol, price_timestamp, winners.price, winners.volume, count(id) AS stored_rows,
       CASE WHEN stored_rows = 0 THEN 'inserted' WHEN bool_and(stored.price = winners.price) THEN 'unchanged'
            ELSE 'updated' END AS outcome,
       if(outcome = 'unchanged', stored_rows, 1) AS rows_after,
       strftime(price_timestamp AT TIME ZONE 'UTC', '%Y_%m') AS partition_month
FROM winners LEFT JOIN raw_market_data AS stored USING (symbol, price_timestamp)
GROUP BY symbol, price_timestamp, winners.price, winners.volume
