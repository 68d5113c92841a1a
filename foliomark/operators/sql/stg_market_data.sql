SELECT symbol, price,
       lead(price) OVER recency AS prev_price,
       coalesce((price - prev_price) / prev_price, 0) AS price_change_pct,
       volume, open_price, high_price, low_price, close_price, adjusted_close,
       price_timestamp, source, created_at,
       row_number() OVER recency AS rn,
       price_timestamp >= TIMESTAMPTZ '2025-06-29 20:00:00+00' AS is_fresh,
       coalesce(volume > 0, false) AS has_volume
FROM {{valid_ticks}}
WINDOW recency AS (PARTITION BY symbol ORDER BY price_timestamp DESC, id DESC)
