SELECT count(*) AS total_rows, count(*) FILTER (symbol = 'ZQINDEX') AS symbol_rows FROM stock_prices_raw
