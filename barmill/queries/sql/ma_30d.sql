SELECT symbol, trade_date, close_price, ma_30d FROM daily
