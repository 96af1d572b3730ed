SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month_start, count(*)::INT AS trading_days,
       TRY_CAST(sum(volume) AS BIGINT) AS total_volume, arg_max(close_price, trade_date) AS month_close_price
FROM (
    SELECT symbol, trade_date, close_price, volume FROM stock_prices_raw
    UNION ALL SELECT symbol, trade_date, close_price, volume FROM appended
)
GROUP BY ALL
