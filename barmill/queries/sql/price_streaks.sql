WITH moves AS (
    SELECT *, ['down', 'flat', 'up'][2 + sign(close_price - prev_close)] AS direction,
           bar_no - row_number() OVER (PARTITION BY symbol, sign(close_price - prev_close) ORDER BY trade_date) AS run
    FROM daily
    WHERE bar_no > 1
)
SELECT symbol, min(trade_date) AS start_date, max(trade_date) AS end_date, direction, count(*)::INT AS bars,
       arg_min(prev_close, trade_date) AS from_close, arg_max(close_price, trade_date) AS to_close
FROM moves
GROUP BY symbol, direction, run
HAVING count(*) >= 5
