WITH new_holdings AS MATERIALIZED {{loaded_holdings}},
     new_ticks AS MATERIALIZED {{loaded_ticks}},
     new_trades AS MATERIALIZED {{loaded_trades}}
FROM (
    WITH raw_portfolio_holdings AS (FROM new_holdings),
         raw_market_data AS (FROM new_ticks),
         raw_transactions AS (FROM new_trades)
    SELECT mart.*, overall_score
    FROM {{portfolio_performance}} AS mart, {{quality_gate}}
    WHERE gate_passed AND EXISTS (FROM holdings_feed) AND EXISTS {{price_snapshot}}
)
