-- Valid holdings at their newest valid price, if that is fresh.
WITH prices AS (
    SELECT symbol, price, price_change_pct, volume, price_timestamp
    FROM {{stg_market_data}}
    WHERE rn = 1 AND is_fresh
)
SELECT *, coalesce(price, 0) AS current_price,
       shares::DECIMAL(38, 8) * current_price AS market_value,
       if(price IS NULL, 0, market_value - cost_basis) AS unrealized_pnl,
       if(cost_basis > 0, 100 * unrealized_pnl / cost_basis, 0) AS return_percentage
FROM {{costed_holdings}} LEFT JOIN prices USING (symbol)
WHERE shares > 0 AND avg_cost > 0
