WITH refused AS (
    SELECT account_id FROM holdings_feed WHERE shares < 0 OR avg_cost <= 0
), taken AS (
    SELECT *, 'feed' AS origin
    FROM holdings_feed ANTI JOIN refused USING (account_id)
    WHERE length(account_id) <= 100 AND length(symbol) <= 20 AND shares IS NOT NULL AND avg_cost IS NOT NULL
      AND (length(currency) > 3 OR length(asset_class) > 50 OR length(sector) > 100 OR length(industry) > 100)
          IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY account_id, symbol ORDER BY record_id DESC) = 1
), kept AS (
    SELECT *, 'stored' AS origin
    FROM raw_portfolio_holdings
    WHERE account_id IN (FROM refused) OR NOT EXISTS (FROM taken)
)
SELECT account_id, symbol, shares, avg_cost,
       round(shares::DECIMAL(38, 8) * avg_cost, 2)::DECIMAL(19, 2) AS cost_basis,
       sector, industry, asset_class, currency, origin
FROM (FROM taken UNION ALL BY NAME FROM kept)
