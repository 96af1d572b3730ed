WITH loads AS (
    SELECT symbol, month_start, company_name, min(ingested_at) AS first_load, max(ingested_at) AS last_load
    FROM bar_units GROUP BY ALL
)
SELECT CASE WHEN first_load < TIMESTAMP '2025-02-01' THEN 'update' ELSE 'insert' END AS change_type, monthly.*
FROM monthly JOIN loads USING (symbol, month_start, company_name)
QUALIFY max(last_load) OVER (PARTITION BY symbol, month_start) >= TIMESTAMP '2025-02-01'
