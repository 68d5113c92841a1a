WITH accounts AS (
    SELECT account_id, count(*) AS return_days, (return_days + 19) // 20 AS tail_days,
           list(-daily_return ORDER BY daily_return)[1:tail_days] AS losses
    FROM {{portfolio_daily_returns}}
    GROUP BY account_id
)
SELECT account_id, return_days, tail_days, list_min(losses) AS value_at_risk,
       list_avg(losses) AS expected_shortfall, list_max(losses) AS worst_loss
FROM accounts
WHERE return_days >= 20
