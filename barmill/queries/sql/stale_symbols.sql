WITH seen AS (
    SELECT symbol, CASE WHEN symbol LIKE '%.NS' THEN 'IN' ELSE 'US' END AS market, last_date, watched
    FROM (SELECT symbol, max(trade_date) AS last_date FROM stock_prices_raw GROUP BY symbol)
    FULL JOIN (SELECT ticker AS symbol, true AS watched FROM watchlist) USING (symbol)
),
lagging AS (
    SELECT *,
           CASE WHEN last_date IS NOT NULL THEN (
               SELECT count(*)::INT FROM sessions s
               WHERE s.market = seen.market AND session_date > last_date
                 AND session_date <= (SELECT max(trade_date) FROM stock_prices_raw)) END AS sessions_behind
    FROM seen
)
SELECT symbol, market, last_date, sessions_behind,
       CASE WHEN last_date IS NULL THEN 'never_loaded' WHEN watched IS NULL THEN 'unwatched'
            WHEN sessions_behind > 3 THEN 'stale' ELSE 'current' END AS status
FROM lagging
