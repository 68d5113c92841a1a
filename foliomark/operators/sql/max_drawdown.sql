WITH days AS (
    SELECT symbol, price_date, close_price,
           max(close_price) OVER (PARTITION BY symbol ORDER BY price_date) AS peak,
           ((peak - close_price) * 10000)::BIGINT / (peak * 10000)::BIGINT AS drawdown
    FROM {{daily_returns}}
), troughs AS (
    FROM days WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, price_date) = 1
)
SELECT symbol, coalesce(t.drawdown, 0) AS max_drawdown,
       min(d.price_date) FILTER (d.close_price = t.peak) AS peak_date,
       t.price_date AS trough_date,
       min(d.price_date) FILTER (d.price_date > t.price_date AND d.close_price >= t.peak) AS recovery_date
FROM days AS d LEFT JOIN troughs AS t USING (symbol)
GROUP BY ALL
