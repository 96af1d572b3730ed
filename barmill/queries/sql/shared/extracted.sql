-- The newest quote of each watched ticker and day in the five years to the run date, in cents.
SELECT CAST(bar_time AS DATE) AS date, ticker, company, open, high, low, close, volume
FROM quotes_in_cents JOIN watchlist USING (ticker)
WHERE CAST(bar_time AS DATE) BETWEEN DATE '2020-03-31' AND DATE '2025-03-31'
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, quote_id DESC) = 1
