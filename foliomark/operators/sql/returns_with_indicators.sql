WITH returns AS (
    SELECT symbol, price_date, daily_return FROM {{daily_returns}} WHERE daily_return IS NOT NULL
), known AS (
    SELECT price_date, indicator_name, arg_max(indicator_value, indicator_date) AS reading,
           max(indicator_date) AS reading_date
    FROM (SELECT DISTINCT price_date FROM returns)
    JOIN raw_economic_indicators
      ON indicator_date <= price_date AND coalesce((created_at AT TIME ZONE 'UTC')::DATE <= price_date, true)
    GROUP BY ALL
)
SELECT returns.*, rate.reading AS overnight_rate, rate.reading_date AS overnight_rate_date,
       level.reading AS price_level, level.reading_date AS price_level_date
FROM returns
LEFT JOIN (FROM known WHERE indicator_name = 'overnight_rate') AS rate USING (price_date)
LEFT JOIN (FROM known WHERE indicator_name = 'price_level') AS level USING (price_date)
