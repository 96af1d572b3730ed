SELECT symbol, trade_date, s.close_price AS stored_close, o.close_price AS offered_close, file_name,
       count(*) OVER (PARTITION BY symbol, trade_date) AS differing_lines
FROM offered o JOIN stock_prices_raw s USING (symbol, trade_date)
WHERE o.close_price <> s.close_price
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY file_name DESC, row_no DESC) = 1
