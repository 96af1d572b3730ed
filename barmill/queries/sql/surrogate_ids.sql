SELECT row_number() OVER (ORDER BY symbol, trade_date) AS id, symbol, trade_date FROM stock_prices_raw
