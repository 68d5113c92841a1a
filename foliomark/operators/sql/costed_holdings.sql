-- Holdings with their exact cost and their cost basis in cents.
SELECT *, shares::DECIMAL(38, 8) * avg_cost AS cost, round(cost, 2)::DECIMAL(19, 2) AS cost_basis
FROM raw_portfolio_holdings
