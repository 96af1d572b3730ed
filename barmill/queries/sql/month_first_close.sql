SELECT symbol, trade_date, month_start, month_open_price
FROM bar_units JOIN symbol_months USING (symbol, month_start)
