-- The daily metrics of each state of the raw table, worked out in integers.
WITH framed AS (
    SELECT *,
           row_number() OVER history AS bar_no,
           lag(close_price) OVER history AS prev_close,
           nullif(lag(units) OVER history, 0) AS base,
           sum(units) OVER week AS sum_7, sum(units * units) OVER week AS squares_7, count(*) OVER week AS n_7,
           sum(units) OVER month AS sum_30, count(*) OVER month AS n_30
    FROM (SELECT *, CAST(close_price::DECIMAL(38,4) * 10000 AS HUGEINT) AS units FROM raw_states)
    WINDOW history AS (PARTITION BY state, symbol ORDER BY trade_date, id),
           week AS (PARTITION BY state, symbol ORDER BY trade_date, id ROWS 6 PRECEDING),
           month AS (PARTITION BY state, symbol ORDER BY trade_date, id ROWS 29 PRECEDING)
),
-- root is the integer square root of (2 * n * deviation in millionths) squared.
guessed AS (
    SELECT *, 40000 * (n_7 * squares_7 - sum_7 * sum_7) AS square, CAST(sqrt(square) AS HUGEINT) + 1 AS guess
    FROM framed
),
rooted AS (
    SELECT *, (guess + square // guess) // 2 AS near, near - (near * near > square)::INT AS root
    FROM guessed
)
SELECT *,
       (units - base) * sign(base) AS gain,
       TRY_CAST((sign(gain) * ((2000000 * abs(gain) + abs(base)) // (2 * abs(base))))::DECIMAL(30,0) * 0.0001
                AS DECIMAL(24,4)) AS wide_return_pct,
       TRY_CAST(wide_return_pct AS DECIMAL(10,4)) AS daily_return_pct,
       CAST((sign(sum_7) * ((2 * abs(sum_7) + n_7) // (2 * n_7)))::DECIMAL(30,0) * 0.0001 AS DECIMAL(15,4)) AS ma_7d,
       CAST((sign(sum_30) * ((2 * abs(sum_30) + n_30) // (2 * n_30)))::DECIMAL(30,0) * 0.0001 AS DECIMAL(15,4)) AS ma_30d,
       TRY_CAST(((root + n_7) // (2 * n_7))::DECIMAL(30,0) * 0.000001 AS DECIMAL(15,6)) AS volatility_7d
FROM rooted
