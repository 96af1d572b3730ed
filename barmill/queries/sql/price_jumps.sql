WITH around AS (
    SELECT *, lag(close_price) OVER history AS prev_close, lag(units) OVER history AS previous,
           lag(units, 2) OVER history AS two_back, lead(units) OVER history AS following
    FROM bar_units
    WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, prev_close, close_price,
       CASE WHEN EXISTS (SELECT 1 FROM stock_splits s
                         WHERE s.symbol = around.symbol AND new_shares > 0 AND old_shares > 0
                           AND abs(ex_date - trade_date) <= 7) THEN 'split'
            WHEN 10 * following BETWEEN 9 * previous AND 11 * previous THEN 'spike'
            WHEN 10 * units BETWEEN 9 * two_back AND 11 * two_back THEN 'rebound'
            ELSE 'unexplained' END AS cause
FROM around
WHERE units > 0 AND previous > 0 AND 10 * greatest(units, previous) >= 13 * least(units, previous)
