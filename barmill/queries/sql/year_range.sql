SELECT symbol, trade_date, close_price,
       max(close_price) OVER frame AS high_52w, min(close_price) OVER frame AS low_52w,
       (count(*) OVER frame)::INT AS frame_bars,
       coalesce(close_price > max(close_price) OVER earlier, false) AS new_high,
       coalesce(close_price < min(close_price) OVER earlier, false) AS new_low
FROM stock_prices_raw
WINDOW frame AS (PARTITION BY symbol ORDER BY trade_date RANGE INTERVAL 363 DAYS PRECEDING),
       earlier AS (PARTITION BY symbol ORDER BY trade_date
                   RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
