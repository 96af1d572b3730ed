WITH watched AS (
    SELECT ticker, CASE WHEN ticker LIKE '%.NS' THEN 'IN' ELSE 'US' END AS market,
           min(trade_date) AS first_bar, max(trade_date) AS last_bar
    FROM watchlist LEFT JOIN stock_prices_raw ON symbol = ticker
    GROUP BY ticker
)
SELECT ticker,
       CASE WHEN last_bar IS NULL THEN 'never_loaded' WHEN min(session_date) < last_bar THEN 'holes'
            ELSE 'behind' END AS reason,
       min(session_date) AS fetch_from, count(*) AS missing_sessions
FROM watched
JOIN sessions USING (market)
ANTI JOIN stock_prices_raw ON symbol = ticker AND trade_date = session_date
WHERE session_date BETWEEN greatest(first_bar, DATE '2020-03-31') AND DATE '2025-03-31'
GROUP BY ticker, last_bar
