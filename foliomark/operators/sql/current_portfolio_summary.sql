SELECT symbol, shares, avg_cost, cost_basis, current_price, market_value, unrealized_pnl, return_percentage,
       sector, industry, updated_at
FROM {{latest_positions}}
