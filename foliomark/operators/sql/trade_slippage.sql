WITH matched AS (
    SELECT trades.*, price_date, close_price, sign(net_shares) * (price - close_price) AS excess
    FROM {{executed_trades}} AS trades
    LEFT JOIN {{daily_returns}} AS closes
      ON trades.symbol = closes.symbol AND price_date BETWEEN transaction_date - 7 AND transaction_date
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY price_date DESC) = 1
)
SELECT transaction_id, account_id, symbol, transaction_date, price_date AS close_date, close_price,
       shares::DECIMAL(38, 8) * excess AS slippage_amount, 10000 * excess / close_price AS slippage_bps
FROM matched
