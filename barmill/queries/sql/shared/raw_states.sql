-- The raw table as it is, as it was before February 2025, and after a weekday run.
WITH stored AS (SELECT * FROM stock_prices_raw),
loadable AS (
    SELECT 0 AS id, date AS trade_date, ticker AS symbol, company AS company_name,
           TRY_CAST(open AS DECIMAL(13,2)) AS open_price, TRY_CAST(high AS DECIMAL(13,2)) AS high_price,
           TRY_CAST(low AS DECIMAL(13,2)) AS low_price, TRY_CAST(close AS DECIMAL(13,2)) AS close_price, volume
    FROM extracted
    QUALIFY bool_and(length(ticker) BETWEEN 1 AND 20 AND length(company) BETWEEN 1 AND 150
                     AND open_price + high_price + low_price + close_price IS NOT NULL
                     AND volume IS NOT NULL) OVER (PARTITION BY ticker)
)
SELECT 'present' AS state, * EXCLUDE (ingested_at) FROM stored
UNION ALL SELECT 'earlier', * EXCLUDE (ingested_at) FROM stored WHERE ingested_at < TIMESTAMP '2025-02-01'
UNION ALL SELECT 'after_run', * EXCLUDE (ingested_at) FROM stored
UNION ALL SELECT 'after_run', * FROM loadable ANTI JOIN stored USING (symbol, trade_date)
