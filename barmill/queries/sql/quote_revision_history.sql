WITH marked AS (
    SELECT *, close_px IS DISTINCT FROM lag(close_px) OVER bar OR volume IS DISTINCT FROM lag(volume) OVER bar AS starts
    FROM (SELECT DISTINCT * FROM dated_quotes WHERE priced)
    WINDOW bar AS (PARTITION BY ticker, trade_date ORDER BY fetched_at, quote_id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at, quote_id) AS version_no
    FROM marked
)
SELECT ticker, trade_date, version_no, close_px, volume, count(*) AS quote_count, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY ticker, trade_date ORDER BY version_no) AS valid_to
FROM numbered
GROUP BY ticker, trade_date, version_no, close_px, volume
