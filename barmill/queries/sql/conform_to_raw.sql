SELECT file_name, row_no, trade_date, symbol, company_name, open_price, high_price, low_price, close_price, volume
FROM typed_rows
