SELECT symbol, company_name, count(*) AS row_count, min(trade_date) AS earliest_date, max(trade_date) AS latest_date
FROM stock_prices_raw
GROUP BY ALL
ORDER BY symbol, company_name
