WITH keyed AS (
    SELECT 'holdings_feed' AS feed, record_id, account_id IS NULL OR symbol IS NULL AS has_null, id,
           min(record_id) OVER (PARTITION BY account_id, symbol) AS first_id
    FROM holdings_feed LEFT JOIN raw_portfolio_holdings USING (account_id, symbol)
    UNION ALL
    SELECT 'transactions_feed', record_id, transaction_id IS NULL, id, min(record_id) OVER (PARTITION BY transaction_id)
    FROM transactions_feed LEFT JOIN raw_transactions USING (transaction_id)
)
SELECT feed, record_id,
       CASE WHEN has_null THEN 'null_key' WHEN id IS NOT NULL THEN 'already_stored'
            WHEN first_id < record_id THEN 'repeated' ELSE 'accepted' END AS verdict,
       if(has_null, NULL, first_id) AS first_record_id
FROM keyed
