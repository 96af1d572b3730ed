SELECT * EXCLUDE (min_close_price, max_close_price, total_volume)
FROM monthly
ORDER BY month_start DESC, symbol, company_name
LIMIT 12
