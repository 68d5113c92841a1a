SELECT account_id, symbol, avg_cost, min(price_timestamp) AS breach_time,
       first(price ORDER BY price_timestamp, ticks.id) AS breach_price, min(price) AS lowest_price
FROM raw_portfolio_holdings JOIN {{valid_ticks}} AS ticks USING (symbol)
WHERE shares > 0 AND avg_cost > 0 AND price <= 0.8 * avg_cost
  AND price_timestamp >= TIMESTAMPTZ '2025-06-29 20:00:00+00'
GROUP BY ALL
