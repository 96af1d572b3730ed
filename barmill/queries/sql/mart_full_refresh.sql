SELECT 'stock_daily_mart' AS table_name, count(*) AS row_count, min(1::BIGINT) AS first_id, nullif(count(*), 0) AS last_id
FROM daily
UNION ALL SELECT 'stock_monthly_mart', count(*), min(1), nullif(count(*), 0) FROM monthly
