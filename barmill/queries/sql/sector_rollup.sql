SELECT sector, month_start, symbols,
       CAST((sign(total) * ((2 * abs(total) + n) // nullif(2 * n, 0)))::DECIMAL(30,0) * 0.0001 AS DECIMAL(10,4)) AS avg_return_pct,
       total_volume
FROM (
    SELECT sector, month_start, count(*) AS symbols, (sum(monthly_return_pct) * 10000)::HUGEINT AS total,
           count(monthly_return_pct) AS n, TRY_CAST(sum(traded) AS BIGINT) AS total_volume
    FROM symbol_months JOIN members USING (symbol)
    GROUP BY ALL
)
