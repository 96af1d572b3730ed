SELECT trade_date, symbol, company_name, open_price, high_price, low_price, close_price, volume, file_name AS source_file
FROM appended
