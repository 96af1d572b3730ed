SELECT symbol, trade_date, close_price,
       CAST((sign(gain) * ((20000 * abs(gain) + abs(base)) // (2 * abs(base))))::DECIMAL(30,0) * 0.01
            AS DECIMAL(22,2)) AS daily_return_pct
FROM daily
ORDER BY 4 DESC NULLS LAST, symbol, trade_date
LIMIT 10
