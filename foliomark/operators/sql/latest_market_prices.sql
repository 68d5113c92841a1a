SELECT symbol, price, volume, price_timestamp, source
FROM raw_market_data
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price_timestamp DESC, id DESC) = 1
