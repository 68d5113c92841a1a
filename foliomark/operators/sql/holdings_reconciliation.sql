WITH traded AS (
    SELECT account_id, symbol, sum(net_shares) AS net, count(*) AS trades FROM {{executed_trades}} GROUP BY ALL
)
SELECT account_id, symbol, coalesce(shares, 0)::DECIMAL(38, 8) AS held_shares, coalesce(net, 0) AS traded_shares,
       held_shares - traded_shares AS difference, coalesce(trades, 0) AS trade_count,
       CASE WHEN id IS NULL THEN 'no_holding' WHEN trades IS NULL THEN 'no_trades' ELSE 'mismatch' END
           AS break_type
FROM raw_portfolio_holdings FULL JOIN traded USING (account_id, symbol)
WHERE difference <> 0
