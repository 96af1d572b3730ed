SELECT row_number() OVER (ORDER BY symbol, trade_date) AS id,
       trade_date, symbol, company_name, open_price, high_price, low_price, close_price, volume,
       daily_return_pct, ma_7d, ma_30d, volatility_7d, TIMESTAMP '2025-03-31 12:30:00' AS transformed_at
FROM daily
