SELECT symbol, year(trade_date)::INT AS trade_year, count(*)::INT AS return_count,
       stddev_pop(r) * sqrt(252) AS annual_volatility,
       list(r ORDER BY r)[(count(*) + 19) // 20] AS var_95,
       list_avg(list(r ORDER BY r)[:(count(*) + 19) // 20]) AS shortfall_95
FROM log_returns
GROUP BY symbol, trade_year
HAVING count(*) >= 20
