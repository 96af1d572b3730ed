SELECT trade_date, symbol, close_price, daily_return_pct, ma_7d, ma_30d, volatility_7d
FROM daily
WHERE symbol = 'ZQINDEX'
ORDER BY trade_date DESC
LIMIT 5
