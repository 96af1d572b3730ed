SELECT symbol, company_name, count(*) AS total_days, min(trade_date) AS earliest_date, max(trade_date) AS latest_date,
       CAST((sign(sum(units)) * ((2 * abs(sum(units)) + 100 * count(*)) // (200 * count(*))))::DECIMAL(30,0) * 0.01
            AS DECIMAL(15,2)) AS avg_close,
       round(min(close_price)::DECIMAL(18,4), 2)::DECIMAL(15,2) AS min_close,
       round(max(close_price)::DECIMAL(18,4), 2)::DECIMAL(15,2) AS max_close
FROM bar_units
GROUP BY symbol, company_name
ORDER BY symbol, company_name
