SELECT ticker, trade_date, count(*) AS row_count, count(DISTINCT quote_id) AS quote_count,
       count(DISTINCT close_px) FILTER (isfinite(close_px)) AS close_count
FROM dated_quotes
GROUP BY ALL
HAVING count(*) > 1
