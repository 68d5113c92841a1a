SELECT account_id, symbol, shares, avg_cost, cost_basis, sector, industry, updated_at, created_at,
       CASE WHEN avg_cost > 0 THEN cost ELSE 0 END AS total_cost_basis,
       avg_cost > 0 AS is_valid_holding,
       cost > 1000000 AS is_large_position,
       CASE WHEN cost < 1000 THEN 'Small' WHEN cost < 10000 THEN 'Medium'
            WHEN cost < 100000 THEN 'Large' ELSE 'Very Large' END AS position_size_category
FROM {{costed_holdings}}
WHERE shares > 0
