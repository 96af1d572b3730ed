SELECT w.ticker, w.company, CASE WHEN count(date) > 0 THEN 'ok' ELSE 'failed' END AS status,
       count(date) AS bars, min(date) AS first_date, max(date) AS last_date
FROM watchlist w LEFT JOIN extracted USING (ticker)
GROUP BY w.ticker, w.company
