SELECT account_id, symbol, shares, cost_basis, current_price, price_timestamp, market_value, unrealized_pnl,
       return_percentage
FROM {{latest_positions}}
