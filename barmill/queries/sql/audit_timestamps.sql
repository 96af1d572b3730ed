SELECT symbol, trade_date, ingested_at, TIMESTAMP '2025-03-31 12:30:00' AS transformed_at FROM stock_prices_raw
