WITH details AS (
    SELECT count(*) AS total_holdings, count(DISTINCT symbol) AS unique_symbols,
           count(*) FILTER (is_large_position) AS large_positions, 0::BIGINT AS negative_shares,
           count(*) FILTER (NOT is_valid_holding) AS negative_costs,
           coalesce(100 * (2 * total_holdings - negative_costs) / nullif(2 * total_holdings, 0), 0) AS accuracy
    FROM {{stg_holdings}}
)
SELECT 'portfolio_consistency' AS check_name, accuracy >= 99 AS passed, accuracy, * EXCLUDE (accuracy)
FROM details
