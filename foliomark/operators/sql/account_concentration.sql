WITH weighted AS (
    SELECT *, sum(market_value) OVER (PARTITION BY account_id) AS total,
           if(total > 0, market_value / total, 0) AS weight
    FROM {{fresh_positions}}
)
SELECT account_id, count(*) AS position_count, total AS total_value, sum(cost_basis) AS total_cost,
       sum(unrealized_pnl) AS total_pnl,
       count(*) FILTER (5 * market_value > total) AS high_count,
       count(*) FILTER (10 * market_value > total AND 5 * market_value <= total) AS medium_count,
       first(symbol ORDER BY market_value DESC, symbol) AS top_symbol,
       max(weight) AS top_weight, sum(weight * weight) AS herfindahl_index
FROM weighted
GROUP BY account_id, total
