SELECT file_name, row_no, date AS date_text, trade_date, strftime(trade_date, '%Y-%m-%d') AS iso_date
FROM text_rows JOIN typed_rows USING (file_name, row_no)
