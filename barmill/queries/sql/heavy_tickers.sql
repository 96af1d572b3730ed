SELECT ticker, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM vendor_quotes
WHERE ticker IS NOT NULL
GROUP BY ticker
QUALIFY estimated_rows * 1000 >= total_rows
