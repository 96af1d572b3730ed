WITH newest AS (
    SELECT * FROM dated_quotes
    WHERE priced AND close_px > 0
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, quote_id DESC) = 1
)
SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start, count(*)::INT AS trading_days,
       avg(close_px) AS avg_close, min(close_px) AS month_low, max(close_px) AS month_high,
       TRY_CAST(sum(volume) AS BIGINT) AS total_volume
FROM newest
GROUP BY ALL
