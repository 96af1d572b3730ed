SELECT market, trade_date, if(daily_return_pct > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY market, trade_date, daily_return_pct > 0
                           ORDER BY abs(daily_return_pct) DESC, symbol))::INT AS place,
       symbol, close_price, daily_return_pct
FROM daily
WHERE daily_return_pct <> 0
QUALIFY place <= 5
