SELECT symbol, trade_date, signal, close_price, ma_7d, ma_30d FROM signals WHERE signal IS NOT NULL
