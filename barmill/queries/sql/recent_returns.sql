SELECT trade_date, symbol, close_price, prev_close, wide_return_pct AS daily_return_pct
FROM daily
ORDER BY symbol, trade_date DESC
LIMIT 20
