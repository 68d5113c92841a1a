-- The sector that most of a symbol's holdings name.
SELECT symbol, sector
FROM raw_portfolio_holdings
WHERE sector <> ''
GROUP BY symbol, sector
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY count(*) DESC, sector) = 1
