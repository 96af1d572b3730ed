SELECT file_name, row_no, date, ticker, company, open, high, low, close, volume FROM text_rows
