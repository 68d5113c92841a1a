WITH fits AS (
    SELECT symbol, count(*) AS common_days,
           count(DISTINCT market_return) > 1 AS market_moves, count(DISTINCT daily_return) > 1 AS symbol_moves,
           regr_slope(daily_return, market_return) AS slope,
           regr_intercept(daily_return, market_return) AS level,
           corr(daily_return, market_return) AS correlation
    FROM {{daily_returns}} JOIN {{benchmark_returns}} USING (price_date)
    WHERE daily_return IS NOT NULL
    GROUP BY symbol
)
SELECT symbol, common_days, if(market_moves, slope, NULL) AS beta, if(market_moves, level, NULL) AS intercept,
       if(market_moves AND symbol_moves, correlation * correlation, NULL) AS r_squared
FROM fits
WHERE common_days >= 20
