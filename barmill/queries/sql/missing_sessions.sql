WITH missed AS (
    SELECT e.*, session_no - row_number() OVER (PARTITION BY e.symbol ORDER BY session_no) AS run
    FROM expected_days e ANTI JOIN stock_prices_raw b ON b.symbol = e.symbol AND b.trade_date = e.session_date
)
SELECT symbol, market, min(session_date) AS gap_start, max(session_date) AS gap_end, count(*)::INT AS sessions
FROM missed
GROUP BY symbol, market, run
