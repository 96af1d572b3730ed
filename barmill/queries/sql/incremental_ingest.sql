SELECT trade_date, symbol, company_name, open_price, high_price, low_price, close_price, volume, file_name
FROM offered ANTI JOIN stock_prices_raw USING (symbol, trade_date)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY arrived_at, file_name, row_no) = 1
