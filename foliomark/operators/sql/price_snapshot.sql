SELECT *, price AS close_price, price AS adjusted_close
FROM {{last_trade}}
WHERE request_symbol IN {{portfolio_symbols}}
