SELECT account_id, count(*) AS return_days, avg(daily_return) * 252 AS annual_return,
       stddev_samp(daily_return) * sqrt(252) AS annual_volatility,
       (annual_return - 0.05) / nullif(annual_volatility, 0) AS sharpe_ratio
FROM {{portfolio_daily_returns}}
GROUP BY account_id
