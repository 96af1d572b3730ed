SELECT CASE WHEN was.state IS NULL THEN 'insert' ELSE 'update' END AS change_type, trade_date, symbol,
       now.close_price, now.daily_return_pct, now.ma_7d, now.ma_30d, now.volatility_7d
FROM daily now
LEFT JOIN (SELECT * FROM daily_states WHERE state = 'earlier') was USING (symbol, trade_date)
WHERE now.daily_return_pct IS DISTINCT FROM was.daily_return_pct OR now.ma_7d IS DISTINCT FROM was.ma_7d
   OR now.ma_30d IS DISTINCT FROM was.ma_30d OR now.volatility_7d IS DISTINCT FROM was.volatility_7d
