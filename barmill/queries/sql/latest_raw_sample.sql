SELECT * EXCLUDE (id, company_name, ingested_at)
FROM stock_prices_raw
WHERE symbol = 'ZQINDEX'
ORDER BY trade_date DESC
LIMIT 3
