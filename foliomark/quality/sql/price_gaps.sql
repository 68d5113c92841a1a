WITH calendar AS (
    SELECT (price_timestamp AT TIME ZONE 'UTC')::DATE AS price_date, row_number() OVER (ORDER BY price_date DESC) AS age
    FROM raw_benchmark_data
    WHERE symbol = 'SPY' AND price_date BETWEEN DATE '2023-06-30' AND DATE '2025-06-30'
    GROUP BY price_date
), observed AS (
    SELECT DISTINCT symbol, price_date FROM {{valid_ticks}}
), missed AS (
    SELECT symbol, price_date, age, age + row_number() OVER (PARTITION BY symbol ORDER BY price_date) AS gap
    FROM (SELECT symbol, min(price_date) AS first_date FROM observed GROUP BY symbol)
    JOIN calendar ON price_date > first_date
    ANTI JOIN observed USING (symbol, price_date)
)
SELECT symbol, min(price_date) AS gap_start, max(price_date) AS gap_end, count(*)::INT AS missing_days,
       min(age) = 1 AS is_open
FROM missed
GROUP BY symbol, gap
