SELECT company_name, month_start, count(*) AS listings, first(symbol ORDER BY traded DESC, symbol) AS primary_symbol,
       TRY_CAST(max(traded) AS BIGINT) AS primary_volume, TRY_CAST(sum(traded) AS BIGINT) AS total_volume
FROM (SELECT company_name, month_start, symbol, sum(volume) AS traded FROM bar_units GROUP BY ALL)
GROUP BY company_name, month_start
