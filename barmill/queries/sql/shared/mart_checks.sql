-- The six mart checks.
SELECT *, expected IS NULL OR observed = expected AS passed
FROM (
    SELECT 'row_parity' AS check_name, count(*) AS observed, (SELECT count(*) FROM stock_prices_raw) AS expected FROM daily
    UNION ALL SELECT 'null_dates', count(*), 0 FROM daily WHERE trade_date IS NULL
    UNION ALL SELECT 'null_closes', count(*), 0 FROM daily WHERE close_price IS NULL
    UNION ALL SELECT 'null_returns', count(*), (SELECT count(DISTINCT symbol) FROM stock_prices_raw)
              FROM daily WHERE daily_return_pct IS NULL
    UNION ALL SELECT 'month_coverage', count(DISTINCT month_start), NULL FROM monthly
    UNION ALL SELECT 'duplicate_keys', count(*), 0
              FROM (SELECT 1 FROM daily GROUP BY symbol, trade_date HAVING count(*) > 1)
)
