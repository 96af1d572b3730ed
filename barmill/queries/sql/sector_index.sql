SELECT sector, trade_date, count(*) AS symbols,
       100 * exp(sum(avg(r)) OVER (PARTITION BY sector ORDER BY trade_date)) AS index_level
FROM log_returns JOIN members USING (symbol)
GROUP BY sector, trade_date
