WITH runs (run_date) AS (VALUES (DATE '2025-02-28'), (DATE '2025-03-14'), (DATE '2025-03-31')),
fetched AS (
    SELECT run_date, ticker, CAST(bar_time AS DATE) AS trade_date, TRY_CAST(close AS DECIMAL(13,2)) AS close_price,
           length(ticker) BETWEEN 1 AND 20 AND length(company) BETWEEN 1 AND 150 AND volume IS NOT NULL
               AND TRY_CAST(open AS DECIMAL(13,2)) + TRY_CAST(high AS DECIMAL(13,2))
                   + TRY_CAST(low AS DECIMAL(13,2)) + close_price IS NOT NULL AS sound
    FROM quotes_in_cents JOIN watchlist USING (ticker) JOIN runs
        ON CAST(fetched_at AS DATE) <= run_date AND CAST(bar_time AS DATE) BETWEEN run_date - INTERVAL 5 YEAR AND run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, ticker, trade_date ORDER BY fetched_at DESC, quote_id DESC) = 1
),
files AS (SELECT run_date, ticker, count(*) AS bars, bool_and(sound) AS loads FROM fetched GROUP BY ALL),
-- Every bar that is stored in the end, with the run that stored it.
stored AS (
    SELECT symbol AS ticker, trade_date, id, close_price, DATE '-infinity' AS since FROM stock_prices_raw
    UNION ALL
    SELECT ticker, trade_date, 0, arg_min(close_price, run_date), min(run_date)
    FROM fetched f JOIN files USING (run_date, ticker)
    WHERE loads AND NOT EXISTS (SELECT 1 FROM stock_prices_raw b WHERE b.symbol = ticker AND b.trade_date = f.trade_date)
    GROUP BY ALL
),
held AS (
    SELECT run_date, ticker, count(*) AS stored_bars, count(*) FILTER (since = run_date) AS inserted,
           min(trade_date) AS first_date, max(trade_date) AS last_date, last(close_price ORDER BY trade_date, id) AS last_close
    FROM stored JOIN runs ON since <= run_date
    GROUP BY ALL
)
SELECT run_date, ticker, CASE WHEN bars IS NULL THEN 'failed' WHEN loads THEN 'loaded' ELSE 'rejected' END AS status,
       coalesce(bars, 0) AS extracted, coalesce(inserted, 0) AS inserted, if(loads, bars - inserted, 0) AS skipped,
       coalesce(stored_bars, 0) AS stored_bars, first_date, last_date, last_close
FROM (SELECT * FROM runs, watchlist) LEFT JOIN files USING (run_date, ticker) LEFT JOIN held USING (run_date, ticker)
