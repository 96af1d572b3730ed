SELECT symbol, trade_date, close_price, volatility_7d FROM daily
