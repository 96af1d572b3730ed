WITH running AS (
    SELECT symbol, trade_date, units, max(units) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak
    FROM bar_units
    WHERE units > 0
),
worst AS (
    SELECT * FROM running
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY units * 100000000000000000000000 // peak, trade_date) = 1
)
SELECT symbol,
       CAST(((2000000 * (peak - units) + peak) // (2 * peak))::DECIMAL(30,0) * 0.0001 AS DECIMAL(10,4)) AS drawdown_pct,
       (SELECT max(trade_date) FROM running r
        WHERE r.symbol = w.symbol AND w.units < w.peak AND r.trade_date < w.trade_date AND r.units = w.peak) AS peak_date,
       CASE WHEN units < peak THEN trade_date END AS trough_date,
       (SELECT min(trade_date) FROM running r
        WHERE r.symbol = w.symbol AND w.units < w.peak AND r.trade_date > w.trade_date AND r.units >= w.peak) AS recovery_date
FROM worst w
