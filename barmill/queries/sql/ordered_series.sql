SELECT * EXCLUDE (id, ingested_at)
FROM stock_prices_raw
ORDER BY symbol, trade_date
