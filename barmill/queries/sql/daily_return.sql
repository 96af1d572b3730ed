SELECT symbol, trade_date, close_price, daily_return_pct FROM daily
