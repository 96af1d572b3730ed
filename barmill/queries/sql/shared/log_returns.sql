-- The log return between consecutive bars whose closes are both positive.
SELECT symbol, market, trade_date, ln(units::DOUBLE / previous::DOUBLE) AS r
FROM (SELECT *, lag(units) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous FROM bar_units)
WHERE units > 0 AND previous > 0
