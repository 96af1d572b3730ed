SELECT * EXCLUDE (id, ingested_at)
FROM stock_prices_raw
WHERE symbol = 'ZQINDEX' AND trade_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
