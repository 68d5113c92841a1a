WITH days AS (
    SELECT sector, price_date, avg(daily_return) AS mean
    FROM {{daily_returns}} JOIN {{symbol_sectors}} USING (symbol)
    WHERE daily_return IS NOT NULL
    GROUP BY ALL
)
SELECT a.sector AS sector_a, b.sector AS sector_b, count(*) AS common_days,
       covar_samp(a.mean, b.mean) AS covariance,
       if(least(count(DISTINCT a.mean), count(DISTINCT b.mean)) > 1, corr(a.mean, b.mean), NULL) AS correlation
FROM days AS a JOIN days AS b ON a.price_date = b.price_date AND a.sector < b.sector
GROUP BY ALL
HAVING common_days >= 20
