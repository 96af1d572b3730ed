SELECT symbol, company_name, trade_date, close_price, volume
FROM stock_prices_raw
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
ORDER BY symbol
