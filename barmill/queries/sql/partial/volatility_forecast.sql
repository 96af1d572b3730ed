-- All columns but the forecast itself.
SELECT symbol, trade_date, avg(size) OVER (history ROWS 6 PRECEDING) AS baseline,
       CASE WHEN lead(size, 7) OVER history IS NOT NULL
            THEN avg(size) OVER (history ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) END AS actual
FROM (SELECT *, least(abs(r), 0.2) AS size FROM log_returns)
WINDOW history AS (PARTITION BY symbol ORDER BY trade_date)
QUALIFY row_number() OVER history >= 30 AND trade_date >= DATE '2024-10-01'
