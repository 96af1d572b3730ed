-- The stored bars, with the close as a whole number of ten-thousandths.
SELECT *,
       CAST(close_price::DECIMAL(38,4) * 10000 AS HUGEINT) AS units,
       CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
       CASE WHEN symbol LIKE '%.NS' THEN 'IN' ELSE 'US' END AS market
FROM stock_prices_raw
