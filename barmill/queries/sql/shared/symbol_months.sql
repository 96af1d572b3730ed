-- Each symbol's calendar months, across company names.
SELECT symbol, month_start,
       count(*) AS bars, sum(volume) AS traded, count(DISTINCT company_name) AS names,
       arg_min(close_price, (trade_date, id)) AS month_open_price, arg_min(units, (trade_date, id)) AS opening,
       arg_max(close_price, (trade_date, id)) AS month_close_price, arg_max(units, (trade_date, id)) AS closing,
       TRY_CAST((sign(closing - opening) * sign(opening)
                 * ((2000000 * abs(closing - opening) + abs(opening)) // nullif(2 * abs(opening), 0))
                )::DECIMAL(30,0) * 0.0001 AS DECIMAL(10,4)) AS monthly_return_pct
FROM bar_units
GROUP BY symbol, month_start
