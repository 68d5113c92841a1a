WITH fractions AS (
    -- Each figure as a fraction whose quotient is to be rounded to a whole number.
    SELECT account_id, symbol, sector, performance_category, market_value AS exact_value,
           [(shares * 100, 1), (avg_cost * 100, 1), (current_price * 100, 1), (market_value, 1),
            (unrealized_pnl, 1), (unrealized_pnl * 1000, cost_basis), (market_value * 1000, total_portfolio_value)
           ]::STRUCT(part DECIMAL(38, 12), whole DECIMAL(38, 12))[] AS figures
    FROM {{portfolio_performance}}
), rounded AS (
    SELECT *, [CASE WHEN f.whole = 0 THEN 0
                    WHEN 2 * abs(f.part % f.whole) = f.whole THEN 2 * round(f.part / f.whole / 2)
                    ELSE round((f.part - f.part % f.whole) / f.whole)
                         + sign(f.part) * (2 * abs(f.part % f.whole) > f.whole)::INT
               END::DECIMAL(30, 0) FOR f IN figures] AS units
    FROM fractions
)
SELECT account_id, symbol,
       (units[1] * 0.01)::DECIMAL(19, 2) AS shares,
       (units[2] * 0.01)::DECIMAL(19, 2) AS avg_cost,
       (units[3] * 0.01)::DECIMAL(19, 2) AS current_price,
       units[4]::DECIMAL(38, 0) AS market_value,
       units[5]::DECIMAL(38, 0) AS unrealized_pnl,
       (units[6] * 0.1)::DECIMAL(38, 1) AS return_percentage,
       (units[7] * 0.1)::DECIMAL(38, 1) AS allocation_percentage,
       performance_category, sector,
       row_number() OVER (ORDER BY exact_value DESC, account_id, symbol) AS value_rank,
       row_number() OVER (ORDER BY units[6], account_id, symbol) AS return_rank
FROM rounded
