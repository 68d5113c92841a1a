SELECT * EXCLUDE (request_symbol)
FROM {{last_trade}}
WHERE price BETWEEN 0.01 AND 100000 AND volume >= 0 AND price_timestamp <= TIMESTAMPTZ '2025-06-30 20:00:00+00'
