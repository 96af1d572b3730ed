SELECT symbol, trade_date, close_price, ma_7d FROM daily
