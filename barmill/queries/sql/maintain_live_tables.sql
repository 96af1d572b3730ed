WITH loads (load_no, ends_before) AS (
    VALUES (1, TIMESTAMP '2024-07-01'), (2, TIMESTAMP '2025-01-01'), (3, TIMESTAMP '2025-02-21'), (4, TIMESTAMP 'infinity')
),
loaded AS (
    SELECT *, last(close_price ORDER BY trade_date, id) OVER (PARTITION BY load_no, symbol, month_start) AS month_close
    FROM bar_units JOIN loads ON ingested_at < ends_before
),
live AS (
    SELECT load_no, unnest(['raw', 'daily']) AS table_name, symbol, trade_date AS row_date, company_name, close_price, volume
    FROM loaded
    UNION ALL
    SELECT load_no, 'monthly', symbol, month_start, company_name, month_close, TRY_CAST(sum(volume) AS BIGINT)
    FROM loaded
    GROUP BY ALL
)
SELECT load_no, table_name, 'symbol' AS lookup, * EXCLUDE (load_no, table_name) FROM live WHERE symbol = 'ZQINDEX'
UNION ALL
SELECT load_no, table_name, 'date', * EXCLUDE (load_no, table_name) FROM live
WHERE row_date = if(table_name = 'monthly', DATE '2024-06-01', DATE '2024-06-28')
