SELECT trade_date, symbol, close_price,
       CAST((sign(sum_7) * ((2 * abs(sum_7) + 100 * n_7) // (200 * n_7)))::DECIMAL(30,0) * 0.01
            AS DECIMAL(15,2)) AS ma_7d,
       CAST((sign(sum_30) * ((2 * abs(sum_30) + 100 * n_30) // (200 * n_30)))::DECIMAL(30,0) * 0.01
            AS DECIMAL(15,2)) AS ma_30d
FROM daily
ORDER BY symbol, trade_date DESC
LIMIT 30
