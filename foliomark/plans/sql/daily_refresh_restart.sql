WITH new_holdings AS MATERIALIZED {{loaded_holdings}},
     new_ticks AS MATERIALIZED {{loaded_ticks}},
     new_trades AS MATERIALIZED {{loaded_trades}},
gate AS (
    WITH raw_portfolio_holdings AS (FROM new_holdings),
         raw_market_data AS (FROM new_ticks),
         raw_transactions AS (FROM new_trades)
    SELECT (EXISTS (FROM holdings_feed) AND EXISTS {{price_snapshot}})::INT AS scored,
           (gate_passed AND EXISTS (FROM holdings_feed) AND EXISTS {{price_snapshot}})::INT AS passed
    FROM {{quality_gate}}
), counts(table_name, rows_before, rows_after) AS (
    SELECT 'raw_market_data', count(*), (SELECT count(*) FROM new_ticks) FROM raw_market_data
    UNION ALL SELECT 'raw_portfolio_holdings', count(*), (SELECT count(*) FROM new_holdings) FROM raw_portfolio_holdings
    UNION ALL SELECT 'raw_transactions', count(*), (SELECT count(*) FROM new_trades) FROM raw_transactions
    UNION ALL SELECT 'data_quality_checks', count(*), count(*) + (SELECT 5 * scored FROM gate) FROM data_quality_checks
    UNION ALL SELECT 'job_runs', count(*), count(*) + (SELECT passed FROM gate) FROM job_runs
    UNION ALL SELECT 'portfolio_performance', 0, count(*) * (SELECT passed FROM gate) FROM new_holdings
              WHERE shares > 0 AND avg_cost > 0
)
SELECT counts.*,
       if(table_name = 'job_runs' AND passed = 1,
          (SELECT count(*) FROM new_ticks WHERE id IS NULL) + (SELECT count(*) FROM new_trades WHERE id IS NULL)
          + (SELECT count(*) FROM new_holdings WHERE origin = 'feed'), NULL) AS records_processed
FROM counts, gate
