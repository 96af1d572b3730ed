WITH ranked AS (
    SELECT sector, month_start, symbol, monthly_return_pct,
           rank() OVER (PARTITION BY sector, month_start ORDER BY monthly_return_pct DESC) AS sector_rank,
           count(*) OVER (PARTITION BY sector, month_start) AS sector_size
    FROM symbol_months JOIN members USING (symbol)
    WHERE monthly_return_pct IS NOT NULL
)
SELECT now.*, was.sector_rank AS previous_rank
FROM ranked now
LEFT JOIN ranked was
       ON was.sector = now.sector AND was.symbol = now.symbol AND was.month_start + INTERVAL 1 MONTH = now.month_start
