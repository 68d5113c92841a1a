SELECT account_id, price_date, count(*) AS position_count,
       sum(shares::DECIMAL(38, 8) * prev_close) AS start_value,
       sum(shares::DECIMAL(38, 8) * (close_price - prev_close)) AS daily_pnl,
       daily_pnl / start_value AS daily_return
FROM raw_portfolio_holdings JOIN {{daily_returns}} USING (symbol)
WHERE shares > 0 AND prev_close IS NOT NULL
GROUP BY account_id, price_date
