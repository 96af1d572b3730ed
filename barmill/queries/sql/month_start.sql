SELECT symbol, trade_date, month_start FROM bar_units
