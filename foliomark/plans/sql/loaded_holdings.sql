-- The holdings after the daily refresh has loaded them.
SELECT loaded.* EXCLUDE (cost_basis), stored.created_at,
       if(origin = 'feed', TIMESTAMPTZ '2025-06-30 20:00:00+00', stored.updated_at) AS updated_at
FROM {{holdings_replace}} AS loaded LEFT JOIN raw_portfolio_holdings AS stored USING (account_id, symbol)
