-- The offered lines that a load inserts.
SELECT * FROM offered ANTI JOIN stock_prices_raw USING (symbol, trade_date)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY file_name, row_no) = 1
