SELECT symbol, month_start,
       CAST((sign(sum(units)) * ((2 * abs(sum(units)) + 100 * count(*)) // (200 * count(*))))::DECIMAL(30,0) * 0.01
            AS DECIMAL(15,2)) AS avg_close,
       round(min(close_price)::DECIMAL(18,4), 2)::DECIMAL(15,2) AS month_low,
       round(max(close_price)::DECIMAL(18,4), 2)::DECIMAL(15,2) AS month_high,
       TRY_CAST(sum(volume) AS BIGINT) AS total_volume
FROM bar_units
GROUP BY symbol, month_start
ORDER BY symbol, month_start DESC
LIMIT 24
