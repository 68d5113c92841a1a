SELECT symbol, price_timestamp, price, volume, close_price, adjusted_close, source
FROM {{price_snapshot}} ANTI JOIN raw_market_data USING (symbol, price_timestamp)
WHERE price BETWEEN 0.01 AND 100000 AND volume >= 0 AND length(symbol) <= 20
  AND price_timestamp <= TIMESTAMPTZ '2025-06-30 20:00:00+00'
QUALIFY row_number() OVER (PARTITION BY symbol, price_timestamp ORDER BY response_id) = 1
