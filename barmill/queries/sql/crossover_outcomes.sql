SELECT s.market, year(s.trade_date)::INT AS signal_year, signal, horizon, count(*) AS signals,
       count(*) FILTER (if(signal = 'bullish', later.units > s.units, later.units < s.units)) AS hits,
       median(later.units::DOUBLE / s.units::DOUBLE) AS median_ratio
FROM (SELECT *, unnest([5, 20, 60]) AS horizon FROM signals WHERE signal IS NOT NULL) s
JOIN daily later ON later.symbol = s.symbol AND later.bar_no = s.bar_no + horizon
WHERE s.units > 0 AND later.units > 0
GROUP BY ALL
