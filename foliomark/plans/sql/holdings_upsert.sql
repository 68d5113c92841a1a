WITH usable AS (
    SELECT *, struct_pack(shares, avg_cost, sector, industry, asset_class, currency) AS new_values
    FROM holdings_feed
    WHERE account_id IS NOT NULL AND symbol IS NOT NULL AND shares >= 0 AND avg_cost > 0
    QUALIFY row_number() OVER (PARTITION BY account_id, symbol ORDER BY record_id DESC) = 1
), stored AS (
    SELECT *, struct_pack(shares, avg_cost, sector, industry, asset_class, currency) AS old_values
    FROM raw_portfolio_holdings
), merged AS (
    SELECT account_id, symbol, coalesce(new_values, old_values) AS final_values, updated_at, received_at,
           CASE WHEN id IS NULL THEN 'inserted' WHEN record_id IS NULL THEN 'kept'
                WHEN new_values IS DISTINCT FROM old_values THEN 'updated' ELSE 'unchanged' END AS change
    FROM stored FULL JOIN usable USING (account_id, symbol)
)
SELECT account_id, symbol, final_values.*,
       if(change IN ('inserted', 'updated'), received_at, updated_at) AS updated_at, change
FROM merged
