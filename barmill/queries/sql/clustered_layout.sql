SELECT 'symbol' AS lookup, * FROM stock_prices_raw WHERE symbol = 'ZQINDEX'
UNION ALL SELECT 'date', * FROM stock_prices_raw WHERE trade_date = DATE '2024-06-28'
UNION ALL SELECT 'symbol_range', * FROM stock_prices_raw WHERE symbol = 'ZQINDEX' AND year(trade_date) = 2024
