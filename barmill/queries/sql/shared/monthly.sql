-- The business columns of the monthly mart.
WITH named AS (
    SELECT symbol, month_start, company_name, sum(units) AS total, count(*) AS n,
           min(close_price) AS min_close_price, max(close_price) AS max_close_price, sum(volume) AS volume
    FROM bar_units
    GROUP BY ALL
)
SELECT month_start, symbol, company_name,
       CAST((sign(total) * ((2 * abs(total) + n) // (2 * n)))::DECIMAL(30,0) * 0.0001 AS DECIMAL(15,4)) AS avg_close_price,
       min_close_price, max_close_price, month_open_price, month_close_price, monthly_return_pct,
       TRY_CAST(volume AS BIGINT) AS total_volume, n::INT AS trading_days
FROM named JOIN symbol_months USING (symbol, month_start)
