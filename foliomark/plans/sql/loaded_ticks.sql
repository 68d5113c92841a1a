-- The ticks after the daily refresh has loaded them, for the symbols of the new holdings.
WITH holdings AS MATERIALIZED {{loaded_holdings}}
FROM (
    WITH raw_portfolio_holdings AS (FROM holdings)
    FROM raw_market_data UNION ALL BY NAME FROM {{market_data_load}}
)
