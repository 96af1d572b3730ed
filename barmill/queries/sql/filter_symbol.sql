SELECT * FROM stock_prices_raw WHERE symbol = 'ZQINDEX'
