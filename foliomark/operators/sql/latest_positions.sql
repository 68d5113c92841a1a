-- Active holdings at their latest price, whatever it is.
SELECT *, coalesce(price, 0) AS current_price,
       shares::DECIMAL(38, 8) * current_price AS market_value,
       if(price IS NULL, 0, market_value - cost_basis) AS unrealized_pnl,
       if(cost_basis > 0, 100 * unrealized_pnl / cost_basis, 0) AS return_percentage
FROM {{costed_holdings}} LEFT JOIN {{latest_market_prices}} USING (symbol)
WHERE shares > 0
