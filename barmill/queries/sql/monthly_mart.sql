SELECT row_number() OVER (ORDER BY symbol, month_start, company_name) AS id, *,
       TIMESTAMP '2025-03-31 12:30:00' AS transformed_at
FROM monthly
