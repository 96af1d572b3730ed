-- The sessions from each symbol's first through its last bar.
SELECT symbol, market, session_date, session_no
FROM (SELECT symbol, market, min(trade_date) AS first_day, max(trade_date) AS last_day FROM bar_units GROUP BY ALL)
JOIN sessions USING (market)
WHERE session_date BETWEEN first_day AND last_day
