WITH downloads AS (
    SELECT ticker, fetched_at, count(DISTINCT quote_id) AS quotes,
           fetched_at > lag(fetched_at) OVER (PARTITION BY ticker ORDER BY fetched_at) + INTERVAL 10 MINUTES AS breaks
    FROM vendor_quotes
    WHERE ticker IS NOT NULL
    GROUP BY ticker, fetched_at
)
SELECT ticker, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       count(*) AS downloads, sum(quotes)::BIGINT AS quotes
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY ticker ORDER BY fetched_at) AS session_no FROM downloads)
GROUP BY ticker, session_no
