WITH held AS (SELECT DISTINCT symbol FROM raw_portfolio_holdings WHERE shares > 0)
SELECT symbol FROM held
UNION ALL
-- The symbols that are priced while nothing is held.
SELECT unnest(['AAPL', 'GOOGL', 'MSFT', 'TSLA', 'AMZN', 'NVDA', 'META', 'NFLX'])
WHERE NOT EXISTS (FROM held)
