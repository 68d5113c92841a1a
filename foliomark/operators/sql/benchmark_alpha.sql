SELECT account_id, count(*) AS common_days, product(1 + daily_return) - 1 AS portfolio_return,
       product(1 + market_return) - 1 AS benchmark_return, portfolio_return - benchmark_return AS alpha
FROM {{portfolio_daily_returns}} JOIN {{benchmark_returns}} USING (price_date)
GROUP BY account_id
