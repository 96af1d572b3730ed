SELECT trade_date, symbol, company_name, open_price, high_price, low_price, close_price, volume,
       daily_return_pct, ma_7d, ma_30d, volatility_7d
FROM daily
