SELECT ticker, company, trade_date, close_price, daily_return_pct, ma_7d, ma_30d, volatility_7d,
       CASE WHEN ma_7d > ma_30d THEN 'up' WHEN ma_7d < ma_30d THEN 'down' WHEN ma_7d = ma_30d THEN 'flat' END AS trend
FROM watchlist
LEFT JOIN (SELECT * FROM daily QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)) ON symbol = ticker
