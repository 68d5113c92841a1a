SELECT symbol, count(*) AS trade_count, sum(shares) AS total_shares,
       sum(shares::DECIMAL(38, 8) * trades.price) AS gross_amount, latest.price AS latest_price
FROM raw_transactions AS trades LEFT JOIN {{latest_market_prices}} AS latest USING (symbol)
WHERE action = 'SELL' AND transaction_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
GROUP BY ALL
