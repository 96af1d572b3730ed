SELECT 'raw.stock_prices_raw' AS table_name, count(*) AS row_count, count(DISTINCT symbol) AS symbols
FROM stock_prices_raw
UNION ALL VALUES ('mart.stock_daily_mart', 0, 0), ('mart.stock_monthly_mart', 0, 0)
