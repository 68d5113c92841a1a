SELECT symbol, (price_timestamp AT TIME ZONE 'UTC')::DATE AS price_date,
       first(price ORDER BY price_timestamp, id) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY price_timestamp, id) AS close_price, count(*) AS tick_count,
       coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS volume,
       weighted_avg(price::DOUBLE, if(volume > 0, volume, NULL)) AS vwap
FROM (SELECT DISTINCT * FROM raw_market_data)
WHERE price > 0.01 AND price < 50000
GROUP BY ALL
