-- Plausible ticks within the two-year lookback.
SELECT *, (price_timestamp AT TIME ZONE 'UTC')::DATE AS price_date
FROM raw_market_data
WHERE price > 0.01 AND price < 50000 AND price_timestamp >= TIMESTAMPTZ '2023-06-30 00:00:00+00'
