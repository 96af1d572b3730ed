-- The load checks on the raw table and on the feed.
WITH keyed AS (
    SELECT 'stock_prices_raw' AS table_name, count(*) AS n,
           count(*) FILTER (symbol IS NULL OR trade_date IS NULL OR close_price IS NULL) AS incomplete
    FROM stock_prices_raw GROUP BY symbol, trade_date
    UNION ALL
    SELECT 'vendor_quotes', count(*), count(*) FILTER (ticker IS NULL OR trade_date IS NULL OR close_px IS NULL)
    FROM dated_quotes GROUP BY ticker, trade_date
    UNION ALL VALUES ('stock_prices_raw', 0, 0), ('vendor_quotes', 0, 0)
)
SELECT *, expected IS NULL OR observed = expected AS passed
FROM (
    SELECT table_name, 'total_rows' AS check_name, sum(n)::BIGINT AS observed, NULL::BIGINT AS expected
    FROM keyed GROUP BY table_name
    UNION ALL SELECT table_name, 'null_rows', sum(incomplete)::BIGINT, 0 FROM keyed GROUP BY table_name
    UNION ALL SELECT table_name, 'duplicate_keys', count(*) FILTER (n > 1), 0 FROM keyed GROUP BY table_name
)
