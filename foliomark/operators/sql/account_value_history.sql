WITH month_ends AS (
    SELECT last_day(DATE '2023-06-01' + to_months(n)) AS month_end FROM range(25) AS months(n)
), positions AS (
    SELECT account_id, symbol, month_end, sum(net_shares) AS held
    FROM {{executed_trades}} JOIN month_ends ON transaction_date <= month_end
    GROUP BY ALL
)
SELECT account_id, month_end, count(*) FILTER (held > 0) AS position_count,
       count(*) FILTER (held > 0 AND close_price IS NULL) AS unpriced_count,
       coalesce(sum(held * close_price) FILTER (held > 0), 0) AS market_value
FROM positions
ASOF LEFT JOIN {{daily_returns}} AS closes ON positions.symbol = closes.symbol AND month_end >= price_date
GROUP BY ALL
