SELECT symbol, trade_date,
       TRY_CAST((sign(units - opening) * sign(opening)
                 * ((2000000 * abs(units - opening) + abs(opening)) // nullif(2 * abs(opening), 0))
                )::DECIMAL(30,0) * 0.0001 AS DECIMAL(10,4)) AS intraday_pct
FROM (SELECT *, CAST(open_price::DECIMAL(38,4) * 10000 AS HUGEINT) AS opening FROM bar_units)
