SELECT symbol, trade_date, close_price, prev_close FROM daily
