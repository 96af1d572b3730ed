WITH known AS (
    SELECT known_on, symbol, trade_date, close_price, units,
           row_number() OVER (PARTITION BY known_on, symbol ORDER BY trade_date DESC) AS age
    FROM bar_units
    JOIN (SELECT DISTINCT last_day(ingested_at) AS known_on FROM stock_prices_raw) ON ingested_at::DATE <= known_on
),
framed AS (
    SELECT known_on, symbol, count(*) AS known_bars, max(trade_date) AS trade_date, arg_min(close_price, age) AS close_price,
           sum(units) FILTER (age <= 30) AS total, least(count(*), 30) AS n
    FROM known
    GROUP BY known_on, symbol
)
SELECT * EXCLUDE (total, n),
       CAST((sign(total) * ((2 * abs(total) + n) // (2 * n)))::DECIMAL(30,0) * 0.0001 AS DECIMAL(15,4)) AS ma_30d
FROM framed
