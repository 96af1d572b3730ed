WITH lookups AS (
    SELECT symbol, trade_date, close_price, units AS closing, unnest([1, 3, 12, 0]) AS months
    FROM (SELECT * FROM bar_units QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol, month_start))
),
dated AS (
    SELECT *, if(months = 0, make_date(year(trade_date) - 1, 12, 31), (trade_date - to_months(months))::DATE) AS base_day
    FROM lookups
),
changes AS (
    SELECT d.symbol, d.trade_date, d.close_price, months,
           TRY_CAST((sign(closing - units) * sign(units)
                     * ((2000000 * abs(closing - units) + abs(units)) // nullif(2 * abs(units), 0))
                    )::DECIMAL(30,0) * 0.0001 AS DECIMAL(10,4)) AS pct
    FROM dated d ASOF LEFT JOIN bar_units b ON b.symbol = d.symbol AND d.base_day >= b.trade_date
)
SELECT symbol, trade_date, close_price,
       max(pct) FILTER (months = 1) AS return_1m_pct, max(pct) FILTER (months = 3) AS return_3m_pct,
       max(pct) FILTER (months = 12) AS return_12m_pct, max(pct) FILTER (months = 0) AS return_ytd_pct
FROM changes
GROUP BY ALL
