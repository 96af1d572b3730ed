-- Every bar with its crossover signal, if it has one.
SELECT *,
       CASE WHEN bar_no > 30 AND spread > 0 AND previous <= 0 THEN 'bullish'
            WHEN bar_no > 30 AND spread < 0 AND previous >= 0 THEN 'bearish' END AS signal
FROM (
    SELECT *, ma_7d - ma_30d AS spread, lag(ma_7d - ma_30d) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous
    FROM daily
)
