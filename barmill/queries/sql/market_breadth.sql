SELECT *, (sum(advancers - decliners) OVER (PARTITION BY market ORDER BY trade_date))::BIGINT AS advance_decline_line
FROM (
    SELECT market, trade_date, count(*) AS symbols,
           count(*) FILTER (close_price > prev_close) AS advancers,
           count(*) FILTER (close_price < prev_close) AS decliners,
           count(*) FILTER (close_price = prev_close) AS unchanged,
           count(*) FILTER (close_price > ma_30d) AS above_ma_30d
    FROM daily
    GROUP BY ALL
)
