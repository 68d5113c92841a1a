WITH positions AS (SELECT *, sum(market_value) OVER () AS total FROM {{latest_positions}})
SELECT account_id, symbol, shares, avg_cost, cost_basis, sector, industry, current_price, volume, price_timestamp,
       market_value, unrealized_pnl, return_percentage, updated_at,
       total AS total_portfolio_value, sum(cost_basis) OVER () AS total_cost_basis,
       sum(unrealized_pnl) OVER () AS total_unrealized_pnl,
       if(total > 0, 100 * market_value / total, 0) AS allocation_percentage,
       (SELECT coalesce(arg_max(band, above), 'Diversified') FROM {{concentration_bands}}
        WHERE total > 0 AND 100 * market_value > above * total) AS concentration_risk,
       (SELECT coalesce(arg_max(band, above), 'Poor Performer') FROM {{performance_bands}}
        WHERE if(cost_basis > 0, 100 * unrealized_pnl > above * cost_basis, above < 0)) AS performance_category,
       TIMESTAMPTZ '2025-06-30 20:00:00+00' AS analysis_timestamp
FROM positions
