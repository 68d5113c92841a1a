SELECT coalesce(sum(market_value), 0) AS total_portfolio_value,
       coalesce(sum(cost_basis), 0) AS total_cost_basis,
       coalesce(sum(unrealized_pnl), 0) AS total_unrealized_pnl
FROM {{fresh_positions}}
