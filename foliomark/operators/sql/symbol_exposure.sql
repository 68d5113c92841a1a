WITH last_ticks AS (SELECT symbol, max(price_timestamp) AS last_tick FROM {{valid_ticks}} GROUP BY symbol)
SELECT symbol, count(*) AS account_count, sum(shares) AS total_shares, sum(cost_basis) AS total_cost,
       sum(market_value) AS market_value,
       coalesce(100 * sum(market_value) / nullif(sum(sum(market_value)) OVER (), 0), 0) AS allocation_percentage,
       last_tick AS last_price_timestamp,
       CASE WHEN count(price) > 0 THEN 'fresh' WHEN last_tick IS NULL THEN 'missing' ELSE 'stale' END
           AS price_status
FROM {{fresh_positions}} LEFT JOIN last_ticks USING (symbol)
GROUP BY symbol, last_tick
