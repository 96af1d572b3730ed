SELECT trade_date, symbol, company_name, open_price, high_price, low_price, close_price, volume,
       count(*) AS copies, min(file_name) AS first_file, max(file_name) AS last_file
FROM offered
GROUP BY ALL
