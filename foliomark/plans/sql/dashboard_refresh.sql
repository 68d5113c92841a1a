SELECT scope, count(symbol) AS position_count, coalesce(sum(market_value), 0) AS total_value,
       coalesce(sum(cost_basis), 0) AS total_cost, coalesce(sum(unrealized_pnl), 0) AS total_pnl,
       if(total_cost > 0, 100 * total_pnl / total_cost, 0) AS overall_return,
       avg(return_percentage) AS avg_return,
       (SELECT avg(accuracy_percentage) FROM data_quality_checks
        WHERE check_timestamp >= TIMESTAMPTZ '2025-06-23 00:00:00+00') AS avg_quality,
       TIMESTAMPTZ '2025-06-30 20:00:00+00' AS last_update
FROM (VALUES ('all', 0), ('min_value', 10000)) AS scopes(scope, least_value)
LEFT JOIN {{fresh_positions}} ON market_value >= least_value
GROUP BY scope
