SELECT account_id, date_trunc('month', transaction_date)::DATE AS month_start, count(*) AS transaction_count,
       sum(if(action = 'BUY', net_amount, 0)) AS bought,
       sum(if(action = 'SELL', net_amount, 0)) AS sold,
       sum(if(action = 'DIVIDEND', shares::DECIMAL(38, 8) * price, 0)) AS dividends,
       sum(coalesce(fees, 0)) AS total_fees,
       bought - sold AS net_invested,
       sum(net_invested) OVER (PARTITION BY account_id ORDER BY month_start) AS cumulative_invested
FROM {{stg_transactions}}
WHERE is_valid_date AND is_valid_amounts
GROUP BY account_id, month_start
